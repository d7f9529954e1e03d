"""Running revenue per customer as keyed state of a stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate, groupby

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

DAY = T.StructType([T.StructField("day", T.LongType())])
DAY_TOTAL = T.StructType([T.StructField("total_and_highest", T.BinaryType())])
TIMES = T.StructType([T.StructField("times", T.BinaryType()), T.StructField("sums", T.BinaryType())])
CUSTOMER = T.StructType([
    *TIMES.fields,
    T.StructField("by_day", T.BooleanType()),
    T.StructField("undated", T.BinaryType()),
    T.StructField("seen", T.BooleanType()),
    T.StructField("alert", T.LongType()),
    T.StructField("present", T.BooleanType()),
])
FEW = 500  # a customer with more times of purchase has state for each day
DAY_MICROS = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1)


def wall_micros(time: Column) -> Column:
    """Microseconds from 1970 to ``time``, a timestamp without zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)
    return F.unix_date(time.cast("date")) * F.lit(DAY_MICROS) + (seconds * 1_000_000).cast("long")


def packed(numbers: Iterable[int]) -> bytes:
    """Whole numbers of up to 38 digits, which cost less in state than as columns."""
    return b"".join(n.to_bytes(16, "little", signed=True) for n in numbers)


def unpacked(data: bytes) -> list[int]:
    return [int.from_bytes(data[i : i + 16], "little", signed=True) for i in range(0, len(data), 16)]


class ThresholdCrossing(StatefulProcessor):
    """The earliest time at which a customer's running revenue exceeds a threshold,
    kept right while purchases arrive in any order.

    Each access to state is a call to another process, which costs more than going
    through hundreds of purchases. So most customers have one record, with the revenue
    at each time, that is read and written once per micro-batch. Customers with more
    than ``FEW`` times have state by day: a day's total and its highest running total,
    and apart from them the revenue at each time of the day. Their new purchases touch
    the times of their own days, and the day of the crossing is found from the totals.

    Input rows have ``time``, the :func:`wall_micros` of the purchase, and ``cents``. A
    customer is put out when the answer changes, with ``present`` false when there no
    longer is one."""

    def __init__(self, threshold):
        self.limit = Decimal(str(threshold)) * 100

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.customer = handle.getValueState("customer", CUSTOMER)
        self.days = handle.getMapState("days", DAY, DAY_TOTAL)
        self.times = handle.getMapState("times", DAY, TIMES)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        times, sums, by_day, undated, seen, *alert = self.customer.get() or (b"", b"", False, b"", False, None, False)
        new, undated = dict(zip(unpacked(times), unpacked(sums))), unpacked(undated)
        for row in rows:
            time, cents = row.time, row.cents
            seen = seen or time is None
            if cents is None:  # without revenue a time changes no total
                continue
            if time is None:
                undated = [sum(undated) + cents]
            else:
                new[time] = new.get(time, 0) + cents
        by_day = by_day or len(new) > FEW
        ordered = sorted(new.items())
        if by_day:
            self.add_to_days(ordered)
            ordered = []
            time, running = self.crossing_by_day()
        else:
            time, running = self.crossing(ordered)
        present = time is not None
        if not present and seen:
            # Undated purchases come last; a crossing there has no date.
            if undated:
                running = (running or 0) + undated[0]
            present = running is not None and running > self.limit
        self.customer.update((packed(t for t, _ in ordered), packed(c for _, c in ordered), by_day, packed(undated), seen, time, present))
        if [time, present] != alert:
            date = None if time is None else EPOCH + dt.timedelta(microseconds=time)
            yield Row(customer_id=key[0], date=date, present=present)

    def add_to_days(self, purchases: list[tuple[int, int]]) -> None:
        for day, new in groupby(purchases, lambda purchase: purchase[0] // DAY_MICROS):
            known = dict(zip(*map(unpacked, self.times.getValue((day,))))) if self.times.containsKey((day,)) else {}
            for time, cents in new:
                known[time] = known.get(time, 0) + cents
            times = sorted(known)
            running = list(accumulate(known[t] for t in times))
            self.times.updateValue((day,), (packed(times), packed(known[t] for t in times)))
            self.days.updateValue((day,), (packed([running[-1], max(running)]),))

    def crossing(self, purchases: Iterable[tuple[int, int]], running: int | None = None) -> tuple[int | None, int | None]:
        """The first time at which the total exceeds the limit, or none, and that total."""
        for time, cents in purchases:
            running = (running or 0) + cents
            if running > self.limit:
                return time, running
        return None, running

    def crossing_by_day(self) -> tuple[int | None, int | None]:
        running = None
        for day, (total, highest) in sorted((key[0], unpacked(value[0])) for key, value in self.days.iterator()):
            if (running or 0) + highest > self.limit:
                return self.crossing(zip(*map(unpacked, self.times.getValue((day,)))), running)
            running = (running or 0) + total
        return None, running

    def close(self) -> None:
        pass
