"""What happens at a station around a departure: how crowded it is, and who serves the turn.

Extracts repeat and re-send legs, so rows are first reduced to one per departure: designator,
route and scheduled time.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.times import from_micros, to_micros
from flightops.operators.features import LEG_KEY, valid_flights, with_turn_slack
from flightops.operators.joins import null_safe_join

STATION = "scheduled_departure_station_code"
MINUTE = 60_000_000


def congestion(flights: DataFrame, minutes: int = 15) -> DataFrame:
    """Per departure, how many others are due within ``minutes`` and how many overdue ones still wait.

    A departure waits from its scheduled time until it leaves; without an actual time it never
    counts as waiting. So those waiting at a moment are the ones that were due before it less those
    that have left by then, which running counts give without pairing departures. The counts run
    within a station's day and start from the totals of the days before, so no task sees more of a
    busy station than a day. Departures near midnight are shown to the day next to theirs as well.
    A null station is a station.
    """
    legs = valid_flights(flights).groupBy(*LEG_KEY).agg(F.max("actual_ts").alias("left_ts"))
    near = minutes * MINUTE
    day = lambda micros: F.floor(micros / (24 * 60 * MINUTE))
    due, left = to_micros(F.col("sched_ts")), to_micros(F.col("left_ts"))
    legs = legs.withColumns({"due": due, "left": left}).withColumn("waits", F.coalesce(F.col("left") > F.col("due"), F.lit(False)).cast("int"))

    def event(when, at, is_due, waiting, leg=None):
        # Leaving takes an even place and being due the odd one after it: at the same moment the one has happened, the other has not.
        return F.struct(day(when).alias("day"), at.alias("at"), F.lit(is_due).alias("is_due"), waiting.alias("waiting"), F.lit(leg is not None).alias("own"))

    own, at = F.col("due"), F.col("due") * 2 + 1
    none = F.lit(0)
    events = F.array(
        event(own, at, 1, F.col("waits"), leg=True),
        F.when(F.col("waits") == 1, event(F.col("left"), F.col("left") * 2, 0, F.lit(-1))),
        F.when(day(own - near) < day(own), event(own - near, at, 1, none)),
        F.when(day(own + near) > day(own), event(own + near, at, 1, none)))
    events = legs.select(*LEG_KEY, "left_ts", F.explode(events).alias("e")).where("e is not null").select(*LEG_KEY, "left_ts", "e.*")

    by_day = Window.partitionBy(STATION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(STATION, "day").agg(F.sum("waiting").alias("waiting")).select(
        STATION, "day", F.coalesce(F.sum("waiting").over(by_day), F.lit(0)).alias("carried"))
    within = Window.partitionBy(STATION, "day").orderBy("at")
    counted = events.withColumns({
        "due_nearby": F.sum("is_due").over(within.rangeBetween(-2 * near, 2 * near)) - 1,
        "since": F.coalesce(F.sum("waiting").over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    }).where("own")
    return null_safe_join(counted, carried, [STATION, "day"]).select(*LEG_KEY, "left_ts", "due_nearby", (F.col("carried") + F.col("since")).alias("overdue"))


def _deal(turns: pd.DataFrame) -> pd.DataFrame:
    """Give each turn of one station and date the crew with the least number that is free when it starts."""
    turns = turns.sort_values(["turn_start", "turn_end"], kind="stable")
    free: list[int] = []
    busy: list[tuple[int, int]] = []
    crew = []
    for start, end in zip(turns["turn_start"].tolist(), turns["turn_end"].tolist()):
        if start == end:
            crew.append(None)
            continue
        while busy and busy[0][0] <= start:
            heapq.heappush(free, heapq.heappop(busy)[1])
        # With nobody free all crews so far are busy, so another one is needed.
        mine = heapq.heappop(free) if free else len(busy) + 1
        heapq.heappush(busy, (end, mine))
        crew.append(mine)
    return turns.assign(crew=pd.array(crew, "Int64"), crews=max((c for c in crew if c), default=0))


def crew_roster(flights: DataFrame) -> DataFrame:
    """Turns with the crew that serves each, with the fewest crews that every station and date needs.

    A turn ends when its departure is due and lasts as long as the longest scheduled turn among its
    rows. Crews are numbered from 1 for each station and date on which turns end, and may start a
    turn the moment their last one is over. Turns without length have no crew. A station's turns of one
    date are dealt in one task: after repeats are merged, they are as many as it can handle in a day.
    """
    turns = with_turn_slack(valid_flights(flights)).groupBy(*LEG_KEY).agg(F.max("turn_sched").alias("minutes"))
    end = to_micros(F.col("sched_ts"))
    length = F.greatest((F.col("minutes") * 60).cast("long"), F.lit(0)) * 1_000_000
    turns = turns.select(*LEG_KEY[:-1], F.to_date("sched_ts").alias("day"), (end - length).alias("turn_start"), end.alias("turn_end"))
    # pandas would turn numbers with nulls among them into floating point.
    turns = turns.withColumn("flight_number", F.col("flight_number").cast("string"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    dealt = turns.groupBy(STATION, "day").applyInPandas(_deal, f"{kinds}, crew long, crews long")
    dealt = dealt.withColumn("flight_number", F.col("flight_number").cast("bigint"))
    return dealt.select(*LEG_KEY[:-1], from_micros(F.col("turn_start")).alias("turn_start"), from_micros(F.col("turn_end")).alias("turn_end"), "crew", "crews")
