"""Observed activity metrics: active users, growth accounting, cohort retention and activity spells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, hll_sketch_agg, lit, struct

from stillhere.functions import model
from stillhere.functions.daybits import WORD_DAYS, DayBitmap
from stillhere.functions.days import build_calendar, within
from stillhere.functions.keys import hash_columns
from stillhere.functions.terms import literal, quoted
from stillhere.operators.history import History, pack_days, unpack_days
from stillhere.operators.reports import aggregate
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS, WEEK_DAYS, DayRange
from stillhere.schemas import CLIENT_KEYS, DAY

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def count_daily_clients(activity: DataFrame) -> DataFrame:
    """Count distinct clients per day as ``n_clients``, over any date span. Days without activity are omitted."""
    return aggregate(
        unpack_days(pack_days(activity, CLIENT_KEYS)), [DAY], n_clients="count(*)"
    )


def rolling_active_users(history: History, days: DayRange) -> DataFrame:
    """Compute exact DAU, WAU (7 days), MAU (28 days) and newly lapsed clients for each day in ``days``.

    A client lapses on the 28th day after its last activity. The history must start 28 days before ``days``.
    Its bitmap is split into words that each cover a chunk of days plus a 28-day lookback. All four metrics are then
    bit tests on a single client row, so only daily counts are shuffled.
    """
    history.require(days.widened(before=MONTH_DAYS))
    chunk_structs = ", ".join(
        f"struct({literal(chunk.first)} AS start, {len(chunk)} AS length, "
        f"{history.bits.word_for(chunk.widened(before=MONTH_DAYS))} AS word)"
        for chunk in days.split(WORD_DAYS - MONTH_DAYS)
    )
    words = (
        history.clients(days)
        .selectExpr(f"inline(array({chunk_structs}))")
        .where("word != 0")
    )
    client_days = words.selectExpr(
        "start", "word", "explode(sequence(0, length - 1)) AS position"
    ).selectExpr(
        f"date_add(start, position) AS {DAY}",
        f"shiftright(word, position) & {2 ** (MONTH_DAYS + 1) - 1} AS recent",
    )
    # In `recent`, bit 28 is the current day and bit 0 is 28 days earlier.
    return aggregate(
        client_days.where("recent != 0").unionByName(
            build_calendar(words.sparkSession, days), allowMissingColumns=True
        ),
        [DAY],
        dau=f"count_if(recent >= {2 ** MONTH_DAYS})",
        wau=f"count_if(recent >= {2 ** (MONTH_DAYS + 1 - WEEK_DAYS)})",
        mau="count_if(recent >= 2)",
        lapsed="count_if(recent = 1)",
    )


def build_daily_sketches(activity: DataFrame, group_col: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the clients per day and ``group_col`` value."""
    sketch = hll_sketch_agg(hash_columns(CLIENT_KEYS), SKETCH_BITS)
    return activity.groupBy(DAY, quoted(group_col)).agg(sketch.alias("sketch"))


def estimate_rolling_clients(
    sketches: DataFrame, group_col: str, days: DayRange, length: int = MONTH_DAYS
) -> DataFrame:
    """Estimate distinct clients over a trailing window of ``length`` days for each day in ``days``.

    ``sketches`` is the output of ``build_daily_sketches``, with one sketch per group and day. It is repartitioned by
    ``group_col`` before the explode, so the exploded copies are not shuffled.
    """
    first_day = literal(days.first)
    last_day = literal(days.last)
    window_end_days = f"sequence(greatest({DAY}, {first_day}), least(date_add({DAY}, {length - 1}), {last_day}))"
    in_range = sketches.where(within(days.widened(before=length - 1)))
    repartitioned = in_range.repartition(
        sketches.sparkSession.sparkContext.defaultParallelism, quoted(group_col)
    )
    exploded = repartitioned.selectExpr(
        f"explode({window_end_days}) AS {DAY}", quoted(group_col), "sketch"
    )
    return aggregate(
        exploded,
        [DAY, group_col],
        mau_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def growth_accounting(history: History, period_days: int = WEEK_DAYS) -> DataFrame:
    """Count active, new, retained, resurrected and lost clients for each complete period of the history.

    Retained and lost clients were active in the previous period; new clients have no earlier activity in the history.
    The period-over-period change in ``n_active`` is therefore ``n_new + n_resurrected - n_lost``.
    """
    bits = history.bits
    period_starts = [
        period.first
        for period in bits.days.split(period_days)
        if len(period) == period_days
    ]
    client_periods = history.clients(bits.days).select(
        *bits.words, explode(lit(period_starts)).alias("period_start")
    )
    flagged = client_periods.select(
        "period_start",
        (bits.first_day() >= col("period_start")).alias("is_new"),
        bits.any_from("period_start", period_days).alias("is_active"),
        bits.any_from(f"date_sub(period_start, {period_days})", period_days).alias(
            "was_active"
        ),
    )
    return aggregate(
        flagged,
        ["period_start"],
        n_active="count_if(is_active)",
        n_new="count_if(is_active AND is_new)",
        n_retained="count_if(is_active AND was_active)",
        n_resurrected="count_if(is_active AND NOT was_active AND NOT is_new)",
        n_lost="count_if(was_active AND NOT is_active)",
    )


def cohort_retention(history: History, params: ModelParams) -> DataFrame:
    """Compute weekly retention for cohorts defined by first-seen week, using complete weeks only.

    Week 1 is the seven days after a client's first active day. ``model_retention`` is the expected retention of a new
    client under ``params``: it must survive the earlier weeks, which is independent of its usage rate.
    """
    bits = history.bits
    clients = history.clients(bits.days).select(
        *bits.words, bits.first_day().alias("first_day")
    )
    clients = clients.selectExpr(
        "*",
        "date_sub(first_day, weekday(first_day)) AS cohort_week",
        f"int(datediff({literal(bits.days.last)}, first_day) div {WEEK_DAYS}) AS weeks",
    )
    client_weeks = clients.selectExpr(
        "*", "explode(if(weeks > 0, sequence(1, weeks), array())) AS week_number"
    )
    client_weeks = client_weeks.withColumn(
        "week_start", expr(f"date_add(first_day, {WEEK_DAYS} * (week_number - 1) + 1)")
    )
    curves = aggregate(
        client_weeks.withColumn("retained", bits.any_from("week_start", WEEK_DAYS)),
        ["cohort_week", "week_number"],
        n_clients="count(*)",
        n_retained="count_if(retained)",
        retention="count_if(retained) / count(*)",
    )
    elapsed_days = f"({WEEK_DAYS} * (week_number - 1))"
    new_client = curves.selectExpr(
        "*", "0 AS frequency", "0 AS age", *model.param_exprs(params)
    )
    with_survival = new_client.withColumns(
        {
            "survives": expr(model.survival(elapsed_days)),
            "delta": expr(f"delta + {elapsed_days}"),
        }
    )
    return with_survival.selectExpr(
        *curves.columns,
        f"survives * {model.return_chance(WEEK_DAYS)} AS model_retention",
    )


def with_activity_spells(
    clients: DataFrame, bits: DayBitmap, max_gap: int = MONTH_DAYS
) -> DataFrame:
    """Add ``spells``: maximal runs of activity whose successive active days are at most ``max_gap`` days apart.

    A spell cannot break within a chunk of ``max_gap + 1`` days, so only a few per-chunk summaries need to be merged.
    """
    chunk_structs = (
        struct(
            chunk.first_day().alias("spell_start"),
            chunk.last_day().alias("spell_end"),
            chunk.count().alias("active_days"),
        )
        for chunk in map(bits.within, bits.days.split(max_gap + 1))
    )
    last_spell = "element_at(done, -1)"
    merged_spell = f"struct({last_spell}.spell_start, next.spell_end, {last_spell}.active_days + next.active_days AS active_days)"
    merge_expr = (
        f"if(datediff(next.spell_start, {last_spell}.spell_end) > {max_gap}, concat(done, array(next)), "
        f"concat(slice(done, 1, size(done) - 1), array({merged_spell})))"
    )
    with_chunks = clients.withColumn(
        "spells",
        F.filter(array(*chunk_structs), lambda chunk: chunk["active_days"] > 0),
    )
    return with_chunks.withColumn(
        "spells",
        expr(
            f"aggregate(slice(spells, 2, size(spells)), slice(spells, 1, 1), (done, next) -> {merge_expr})"
        ),
    )
