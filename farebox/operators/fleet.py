"""Fleet metrics: peak concurrent trips and net cab flow per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from farebox.functions.features import pickup_period
from farebox.functions.values import null_safe_hash
from farebox.schemas import CORE_COLUMNS, DROPOFF_TIME, PICKUP_TIME

_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def daily_peak_load(trips: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent distinct trips and when it was first reached.

    A trip is active over [pickup, dropoff), at microsecond precision. To avoid a self-join, trips
    are split at hour boundaries and each segment emits a +1 and a -1 event, so the running sum can
    be partitioned by hour. `cab_hours` is the area under the load curve.
    """
    start, end, hour, event_time, load = map(
        F.col, ("start", "end", "hour", "at", "load")
    )
    deduplicated = trips.groupBy(
        epoch_micros(F.col(PICKUP_TIME)).alias("start"), null_safe_hash(*CORE_COLUMNS)
    ).agg(F.max(epoch_micros(F.col(DROPOFF_TIME))).alias("end"))
    one_hour = F.lit(_MICROS_PER_HOUR)
    hours = F.sequence(start - F.pmod(start, one_hour), end - 1, one_hour)
    start_event = (F.greatest(start, hour), F.lit(1))
    end_event = (F.least(end, hour + one_hour), F.lit(-1))
    events = (
        deduplicated.withColumn("hour", F.explode(hours))
        .select(hour, F.stack(F.lit(2), *start_event, *end_event).alias("at", "step"))
        .groupBy(hour, event_time)
        .agg(F.sum("step").alias("step"))
    )

    hour_window = Window.partitionBy(hour).orderBy(event_time)
    duration = F.lead(event_time).over(hour_window) - event_time
    return (
        events.withColumns({"load": F.sum("step").over(hour_window), "lasts": duration})
        .filter(load > 0)
        .groupBy(from_epoch_micros(hour).cast("date").alias("service_date"))
        .agg(
            F.max(load).alias("peak_trips"),
            from_epoch_micros(F.min_by(event_time, F.struct(-load, event_time))).alias(
                "peak_at"
            ),
            (F.sum(load * F.col("lasts").cast("double")) / one_hour).alias("cab_hours"),
        )
    )


def zone_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs by zone and time of day, using each event's own timestamp.

    A negative `cab_surplus` means empty cabs must be moved into the zone. Events without a location
    id are excluded, and ids missing from `zones` get a null zone name.
    """
    events = F.stack(
        F.lit(2),
        *("pulocationid", "pickup_hour", F.lit(True)),
        *("dolocationid", F.hour(DROPOFF_TIME), F.lit(False)),
    )
    pickups = F.count_if("is_pickup")
    dropoffs = F.count_if(~F.col("is_pickup"))
    balance = (
        trips.select(events.alias("locationid", "hour", "is_pickup"))
        .filter(F.col("locationid").isNotNull())
        .groupBy("locationid", pickup_period("hour").alias("period"))
        .agg(
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
            (dropoffs - pickups).alias("cab_surplus"),
        )
    )
    return zones.select("locationid", "zone_name").join(balance, "locationid", "right")
