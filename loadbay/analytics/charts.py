"""Artist and song metrics from the typed chart table. Songs are keyed by artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    substring,
)

from loadbay.definitions import CHART_MARKETS
from loadbay.operators.ordering import top_n_per_group, rank_descending


def artist_chart_summary(chart: DataFrame) -> DataFrame:
    """Return entry, song and month counts, best position, revenue and revenue rank per artist."""
    revenue = coalesce(F.sum("indicative_revenue"), lit(0).cast("decimal(38,18)"))
    artist_metrics = (
        chart.where(col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("song").alias("n_songs"),
            count_distinct("chart_month").alias("n_months"),
            F.min("chart_position").alias("best_position"),
            revenue.alias("total_revenue"),
        )
    )
    return rank_descending(artist_metrics, "total_revenue", "artist", "revenue_rank")


def chart_market_leaders(chart: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` songs per market and month, breaking ties by artist, then title."""
    entry_keys = ["chart_month", "artist", "song"]
    market_positions = (
        chart.dropna(subset=entry_keys)
        .groupBy(*entry_keys)
        .agg(*(F.min(market).alias(market) for market in CHART_MARKETS))
        .unpivot(entry_keys, list(CHART_MARKETS), "market", "market_position")
        .where(col("market_position").isNotNull())
    )
    order_cols = ["market_position", "artist", "song"]
    top_songs = top_n_per_group(
        market_positions, ["market", "chart_month"], order_cols, n, "place"
    )
    return top_songs.select(
        "market", "chart_month", "place", "artist", "song", "market_position"
    )


def chart_runs(chart: DataFrame) -> DataFrame:
    """Find each song's runs of consecutive months. Rows whose month is not ``yyyy-MM`` are ignored."""
    song_keys = ["artist", "song"]
    month = col("chart_month")
    month_index = substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast(
        "int"
    )
    monthly_positions = (
        chart.dropna(subset=song_keys)
        .where(month.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"))
        .groupBy(*song_keys, month)
        .agg(F.min("chart_position").alias("chart_position"))
    )
    # Each window partition has one row per month, regardless of the song's entry count.
    song_window = Window.partitionBy(*song_keys).orderBy(month)
    is_consecutive = (month_index - lag(month_index).over(song_window)).eqNullSafe(1)
    return (
        monthly_positions.withColumn("starts", (~is_consecutive).cast("int"))
        .withColumn("run_no", F.sum("starts").over(song_window).cast("int"))
        .groupBy(*song_keys, "run_no")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.min("chart_position").alias("best_position"),
        )
    )
