"""Read records from CSV files of any size, even if quoted fields span lines and input splits.

A line's final quote state depends only on its text and its initial quote state. Each split is
therefore scanned for both initial states. One summary row per split is then used to resolve its
actual initial state and the number of preceding records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.functions.parsing import split_csv_records, ends_in_quotes
from shelfscope.operators.joins import lookup_join, materialize_lookup
from shelfscope.scratch import stage

_SPLIT_KEY = ["file_path", "file_block_start"]
# Two-element array columns are indexed by initial state: 0 is outside quotes, 1 is inside.
_INITIAL_QUOTE_STATES = (0, 1)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Return ``seq`` (read order), ``file_name`` and ``line`` for each non-empty record."""
    lines_df = stage(_scan_quote_states(spark, location), "csv-lines")
    initial_state = F.col("case")
    record_parts_df = lookup_join(
        lines_df, materialize_lookup(_resolve_split_starts(lines_df)), _SPLIT_KEY
    ).select(
        "file_path",
        (
            F.col("records_before")
            + F.col("ended")[initial_state]
            + F.col("open")[initial_state]
        ).alias("record"),
        F.struct("file_block_start", "number", "value").alias("part"),
    )
    record_text = F.array_join(F.sort_array(F.collect_list("part"))["value"], "\n")
    return (
        record_parts_df.groupBy("file_path", "record")
        .agg(record_text.alias("text"))
        .select("*", F.posexplode(split_csv_records("text")).alias("place", "line"))
        .select(
            F.struct("file_path", "record", "place").alias("seq"),
            F.col("file_path").alias("file_name"),
            "line",
        )
    )


def _scan_quote_states(spark: SparkSession, location: str) -> DataFrame:
    """Compute each line's final quote state and running record count for both initial states.

    ``open`` flags an unclosed quote, and ``ended`` counts the records completed within the split.
    """
    transitions = F.array(
        *(
            ends_in_quotes(F.col("value"), bool(state)).cast("int")
            for state in _INITIAL_QUOTE_STATES
        )
    )
    lines_df = spark.read.text(location, lineSep="\n").select(
        *(F.col("_metadata")[name].alias(name) for name in _SPLIT_KEY),
        F.monotonically_increasing_id().alias("number"),
        "value",
        transitions.alias("steps"),
    )
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("number")
    record_counts = F.array(
        *(
            F.sum(1 - F.col("open")[state]).over(window)
            for state in _INITIAL_QUOTE_STATES
        )
    )
    return _accumulate_quote_state(lines_df, window).withColumn("ended", record_counts)


def _resolve_split_starts(lines_df: DataFrame) -> DataFrame:
    """Return each split's initial state (``case``) and the ``records_before`` it in its file."""
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.max_by("open", "number").alias("steps"),
        F.max_by("ended", "number").alias("ended"),
    )
    window = Window.partitionBy("file_path").orderBy("file_block_start")
    record_count = F.col("ended")[F.col("case")]
    return (
        _accumulate_quote_state(splits_df, window)
        .withColumn("case", F.lag(F.col("open")[0], default=0).over(window))
        .select(
            *_SPLIT_KEY,
            "case",
            (F.sum(record_count).over(window) - record_count).alias("records_before"),
        )
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Fold the per-row transitions in ``steps`` into the cumulative quote state ``open``.

    A transition preserves, toggles or sets the state, so the current state is the last value set,
    inverted once for each toggle since then.
    """
    from_outside, from_inside = (
        F.col("steps")[state] for state in _INITIAL_QUOTE_STATES
    )
    toggle_count = F.col("flips")
    last_set = F.col("last_set")
    set_value = F.when(from_outside == from_inside, from_outside + toggle_count)
    end_states = (
        ((F.coalesce(last_set, F.lit(state)) + toggle_count) % 2).cast("int")
        for state in _INITIAL_QUOTE_STATES
    )
    return (
        df.withColumn("flips", F.count_if(from_outside > from_inside).over(window))
        .withColumn("last_set", F.last(set_value, ignorenulls=True).over(window))
        .withColumn("open", F.array(*end_states))
        .drop("steps", "flips", "last_set")
    )
