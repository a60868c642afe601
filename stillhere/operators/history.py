"""Per-client activity bitmaps over a date range, which can be sliced into shorter windows without rescanning."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stillhere.functions.daybits import WORD_DAYS, DayBitmap
from stillhere.functions.terms import literal, quoted
from stillhere.operators.reports import aggregate
from stillhere.periods import DayRange
from stillhere.schemas import CLIENT_KEYS, DAY, HISTORY, SUMMARY_COLUMNS
from stillhere.session import LayoutTransform
from stillhere.sources.scratch import ScratchSpace

_VARIANT_GROUPS = 256


@dataclass(frozen=True)
class History:
    """Client activity: ``frame`` has one row per client and ``dims`` combination, with its active days in ``bits``."""

    frame: DataFrame
    bits: DayBitmap
    dims: tuple[str, ...] = ()
    keys: tuple[str, ...] = CLIENT_KEYS

    @classmethod
    def of(
        cls,
        activity: DataFrame,
        days: DayRange,
        dims: Sequence[str] = (),
        keys: Sequence[str] = CLIENT_KEYS,
    ) -> History:
        """Aggregate batch or streaming activity into day bitmaps. Rows outside ``days`` set no bits.

        This is the only shuffle of activity rows that most jobs need. Partial aggregation emits one row per client
        and task, so even a hot key with a third of the table loads its reducer no more than any daily user.
        """
        bits = DayBitmap.named(days)
        frame = activity.groupBy(*map(quoted, (*keys, *dims))).agg(
            *bits.union_of(DayBitmap.of_row(days))
        )
        return cls(frame, bits, tuple(dims), tuple(keys))

    def saved(self, scratch: ScratchSpace) -> History:
        """Materialise the history in scratch storage for reuse across Spark jobs."""
        return replace(self, frame=scratch.save(self.frame))

    def clients(self, window: DayRange, *aggregates: Column) -> DataFrame:
        """Return one row per client in the full range, with its bitmap and its first-seen dimensions in ``window``.

        The dimensions come from a single row on the first active day: the minimum ordered by ``dims``, nulls first.
        Any extra ``aggregates`` over the client's rows in ``frame`` are computed in the same aggregation.
        """
        return self._with_first_dims(self._merged([window], *aggregates), 0)

    def summary(
        self, window: DayRange | None = None, keep_days: bool = False
    ) -> DataFrame:
        """Return recency, frequency, opportunities and first-seen dimensions for clients active in ``window``.

        ``keep_days`` adds the ``history`` column, which allows late-arriving activity to be merged in afterwards.
        """
        window = window or self.bits.days
        return self.described(
            self.clients(window), window, *[self.kept_days(window)] * keep_days
        )

    def summaries(
        self,
        windows: Sequence[DayRange],
        scratch: ScratchSpace,
        arrange: LayoutTransform | None = None,
    ) -> list[DataFrame]:
        """Return a ``summary`` with ``history`` per window. Clients are aggregated, laid out and saved only once."""
        merged_df = self._merged(windows)
        saved_df = scratch.save(arrange(merged_df) if arrange else merged_df)
        return [
            self.described(
                self._with_first_dims(saved_df, index), window, self.kept_days(window)
            )
            for index, window in enumerate(windows)
        ]

    def described(
        self, clients: DataFrame, window: DayRange, *extra_exprs: str
    ) -> DataFrame:
        """Select the summary columns and ``extra_exprs`` for the rows of ``clients`` that are active in ``window``."""
        window_bits = self.bits.within(window)
        active_df = with_pattern(clients.where(window_bits.any()), window_bits)
        return active_df.selectExpr(
            *map(quoted, (*self.keys, *SUMMARY_COLUMNS, *self.dims)), *extra_exprs
        )

    def kept_days(self, window: DayRange, began_late: str = "false") -> str:
        """Build the SQL for ``history``: the bitmap for ``window``, and whether the first day has only late rows."""
        return f"struct({self.bits.within(window).as_array()} AS days, {began_late} AS began_late) AS {HISTORY}"

    def client_days(self, days: DayRange) -> DataFrame:
        """Return one row per client and active day in ``days``."""
        blocks = ", ".join(
            f"struct({literal(block.first)} AS block, {self.bits.word_for(block)} AS word)"
            for block in days.split(WORD_DAYS)
        )
        keys = list(map(quoted, self.keys))
        return unpack_days(
            self.clients(days).selectExpr(*keys, f"inline(array({blocks}))")
        ).select(*keys, DAY)

    def require(self, days: DayRange) -> None:
        """Raise if the history does not cover ``days``, since unread days would be mistaken for inactivity."""
        if not self.bits.days.covers(days):
            raise ValueError(f"the history of {self.bits.days} does not cover {days}")

    def _merged(self, windows: Sequence[DayRange], *aggregates: Column) -> DataFrame:
        """Aggregate per client, with each window's first active day and dimensions in the struct ``first_<index>``."""
        self.require(DayRange.covering(windows))
        if not self.dims and not aggregates:
            return self.frame
        first_seen_aggs = []
        for index, window in enumerate(windows if self.dims else ()):
            first_day = self.bits.within(window).first_day()
            first_seen = F.min(
                when(first_day.isNotNull(), struct(first_day, *map(quoted, self.dims)))
            )
            first_seen_aggs.append(first_seen.alias(f"first_{index}"))
        return self.frame.groupBy(*map(quoted, self.keys)).agg(
            *self.bits.union_of(), *aggregates, *first_seen_aggs
        )

    def _with_first_dims(self, merged_df: DataFrame, index: int) -> DataFrame:
        dims = [f"first_{index}.{quoted(name)}" for name in self.dims]
        return (
            merged_df.selectExpr(f"* EXCEPT (first_{index})", *dims)
            if dims
            else merged_df
        )


def with_pattern(clients: DataFrame, bits: DayBitmap) -> DataFrame:
    """Add the summary columns derived from ``bits``. They are null for clients with no active days."""
    day_stats = clients.withColumns(
        {
            "min_day": bits.first_day(),
            "max_day": bits.last_day(),
            "n_days": when(bits.any(), bits.count()),
        }
    )
    return with_rfn(day_stats, bits.days)


def with_rfn(clients: DataFrame, window: DayRange) -> DataFrame:
    """Derive the model inputs from ``min_day``, ``max_day`` and ``n_days``. Frequency excludes the first active day."""
    return clients.withColumns(
        {
            "recency": expr("datediff(max_day, min_day)"),
            "frequency": expr("n_days - 1"),
            "n": expr(f"datediff({literal(window.last)}, min_day)"),
        }
    ).drop("n_days")


def patterns_per_window(
    clients: DataFrame,
    bits: DayBitmap,
    label_col: str,
    windows: Mapping[Hashable, DayRange],
    extra_cols: Callable[[DayRange], Sequence[Column]] = lambda window: (),
) -> DataFrame:
    """Return the window label, pattern and ``extra_cols`` for each client and window in which it is active.

    Patterns do not depend on absolute dates, so all windows are aligned on their last day and
    share one set of expressions.
    """
    longest_window = max(windows.values(), key=len)
    aligned_bits = DayBitmap.named(longest_window, "window")
    window_structs = [
        struct(
            lit(label).alias(label_col),
            *aligned_bits.assigned(
                bits.within(window).within(
                    DayRange.ending(window.last, len(longest_window))
                )
            ),
            *extra_cols(window),
        )
        for label, window in windows.items()
    ]
    active_df = clients.select(inline(array(*window_structs))).where(aligned_bits.any())
    return with_pattern(active_df, aligned_bits).drop(
        "min_day", "max_day", *aligned_bits.words
    )


def pack_days(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack active days into one bitmap ``word`` per key and 63-day calendar ``block``, with no fixed date range."""
    return aggregate(with_day_bit(activity), [*keys, "block"], word="bit_or(word)")


def with_day_bit(activity: DataFrame) -> DataFrame:
    """Add the ``block`` containing each row's day, and a ``word`` with only that day's bit set."""
    position = f"pmod(unix_date({DAY}), {WORD_DAYS})"
    return activity.selectExpr(
        "*",
        f"date_sub({DAY}, {position}) AS block",
        f"shiftleft(1L, {position}) AS word",
    )


def unpack_days(blocks: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per set bit, with its ``position`` and its day, offset from ``block``."""
    bit_range = "sequence(bit_count(word ^ (word - 1)) - 1, length(bin(word)) - 1)"
    positions = blocks.where("word != 0").selectExpr(
        "*", f"explode({bit_range}) AS position"
    )
    return positions.where("getbit(word, position) = 1").selectExpr(
        "*", f"date_add(block, position) AS {DAY}"
    )


def deduplicate_daily_activity(
    activity: DataFrame,
    dims: Sequence[str],
    keys: Sequence[str] = CLIENT_KEYS,
    arrange: LayoutTransform | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Deduplicate to one row per key and day, keeping the minimum row ordered by ``dims``, nulls first.

    Comparing strings requires a sort, so it is done on the packed bitmaps: each variant (combination of ``dims``)
    masks out the days of the variants sorted before it. ``arrange`` lays out the blocks before they are exploded.

    With ``in_runs``, successive active days in a block with the same ``dims`` are collapsed into one row. Its day is
    the start of the run, and its ``word`` is a bitmap of the run's days, offset from that start.
    """
    key_cols = list(map(quoted, keys))
    dims_expr = f"struct({', '.join(map(quoted, dims))}) AS dims"
    variants = pack_days(activity, (*keys, *dims)).selectExpr(
        *key_cols, "block", "word", dims_expr
    )
    # Variants per key are unbounded, so a salted pass first reduces them to at most one per day and salt value.
    for salt in [pmod(xxhash64("dims"), lit(_VARIANT_GROUPS))], []:
        preceding = (
            Window.partitionBy(*key_cols, "block", *salt)
            .orderBy("dims")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seen_mask = coalesce(bit_or("word").over(preceding), lit(0))
        variants = variants.withColumn(
            "word", col("word").bitwiseAND(bitwise_not(seen_mask))
        ).where("word != 0")
    variants = arrange(variants) if arrange else variants
    if in_runs:
        return _split_variant_runs(variants, key_cols).select(
            *key_cols, DAY, "word", "dims.*"
        )
    return unpack_days(variants).select(*key_cols, DAY, "dims.*")


def _split_variant_runs(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each variant into runs wherever another with the same key and block is active. Bitmaps must be disjoint."""
    all_days = bit_or("word").over(Window.partitionBy(*keys, "block"))
    days = unpack_days(variants.withColumn("_others", all_days.bitwiseXOR(col("word"))))
    # Of two disjoint bitmaps, the one containing the latest day is numerically greater.
    earlier_mask = "(shiftleft(1L, position) - 1)"
    continues_run = expr(f"(word & {earlier_mask}) > (_others & {earlier_mask})")
    run_word = expr("shiftright(word, position) & (shiftright(_others, position) - 1)")
    return days.where(~continues_run).withColumn("word", run_word)


def by_week(blocks: DataFrame) -> DataFrame:
    """Split blocks into weeks and rebalance by week, so that writing the daily rows needs no further shuffle."""
    weeks = blocks.selectExpr(
        "*", f"explode(sequence(0, {WORD_DAYS - 1}, 7)) AS position"
    )
    week_cols = {
        "block": expr("date_add(block, position)"),
        "word": expr("shiftright(word, position) & 127"),
    }
    return (
        weeks.withColumns(week_cols)
        .where("word != 0")
        .drop("position")
        .hint("rebalance", "block")
    )
