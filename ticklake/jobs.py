"""Runnable jobs: each takes a SparkSession and a folder of ``<table>.parquet``
tables and returns the job's result as a DataFrame.

The parameters each job runs with are the module constants below; they are
chosen for the historical tick data these jobs are run against (a fixed
``as_of`` instead of the wall clock, a time range that crosses a month
boundary, one month for backfills).  Library functions in ``ticklake.operators``
take the same parameters as arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.symbols import parse_watchlists, watch_symbols
from ticklake.functions.timeutil import lit_instant, month_bounds, now_utc
from ticklake.operators import bars, ingest, movers, quality, rolling, sequences, serving, snapshots
from ticklake.operators.staging import stage
from ticklake.plans import load as loader
from ticklake.plans import publishing, refresh, repair
from ticklake.session import ensure_utc, new_run_dir
from ticklake.sources import sinks
from ticklake.sources.tables import read_named, table_path
from ticklake.streaming.ingest import StreamIngest, refresh_on_schedule
from ticklake.streaming.snapshots import StreamSnapshots

UTC = _dt.timezone.utc
AS_OF = _dt.datetime(2025, 3, 21, tzinfo=UTC)
RANGE_START = _dt.datetime(2025, 2, 24, tzinfo=UTC)
RANGE_END = _dt.datetime(2025, 3, 6, 23, 59, 59, 999999, tzinfo=UTC)
#: The longest trailing frame of the marts: a range needs the ticks of one frame before it.
LONGEST_FRAME = _dt.timedelta(hours=1)
SERIES_SYMBOL = "KVRA"
BACKFILL_MONTH = "2025_03"
BARS_DAY = _dt.date(2025, 4, 3)
WATCHLIST = "default"
LATE_LAG_SECONDS = 3600
OUTAGE_SECONDS = 300
REFRESH_EVERY_SECONDS = 300


def _raw(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_named(spark, base, "raw_ticks")


def _staged(spark: SparkSession, base: str) -> DataFrame:
    return stage(_raw(spark, base))


def _accepted(spark: SparkSession, base: str) -> list[str]:
    return watch_symbols(read_named(spark, base, "watchlists"), WATCHLIST)


# Staging and rolling marts

def stage_ticks(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base)


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return rolling.moving_averages(_staged(spark, base))


def volume_spikes(spark: SparkSession, base: str) -> DataFrame:
    return rolling.volume_spikes(_staged(spark, base))


def trailing_volume_window(spark: SparkSession, base: str) -> DataFrame:
    return rolling.trailing_volume_window(_staged(spark, base))


def spike_events(spark: SparkSession, base: str) -> DataFrame:
    return rolling.spike_events(_staged(spark, base))


def _backfilled(spark: SparkSession, base: str, mart: str) -> DataFrame:
    """Build the marts, rebuild one month of them and swap it in; returns that month of a mart."""
    marts, raw = f"{new_run_dir(spark, 'backfill')}/marts", _raw(spark, base)
    refresh.refresh_marts(spark, raw, marts, AS_OF)
    refresh.replace_month(spark, raw, marts, BACKFILL_MONTH)
    start, end = month_bounds(BACKFILL_MONTH)
    at = F.col("event_timestamp")
    return refresh.read_mart(spark, marts, mart).where((at >= lit_instant(start)) & (at < lit_instant(end)))


def moving_averages_for_month(spark: SparkSession, base: str) -> DataFrame:
    return _backfilled(spark, base, "moving_average")


def volume_spikes_for_month(spark: SparkSession, base: str) -> DataFrame:
    return _backfilled(spark, base, "volume_spikes")


def moving_average_crossovers(spark: SparkSession, base: str) -> DataFrame:
    return sequences.average_crossovers(rolling.moving_averages(_staged(spark, base)))


def spike_price_reactions(spark: SparkSession, base: str) -> DataFrame:
    staged = _staged(spark, base)
    return sequences.price_reactions(rolling.spike_events(staged), staged)


def feed_outages(spark: SparkSession, base: str) -> DataFrame:
    return sequences.feed_outages(_raw(spark, base), _bars(spark, base), OUTAGE_SECONDS)


# Movers

def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return movers.latest_prices(_staged(spark, base))


def baseline_prices(spark: SparkSession, base: str) -> DataFrame:
    return movers.baseline_prices(_staged(spark, base), AS_OF)


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    return movers.price_changes(_staged(spark, base), AS_OF)


def mover_ranking(spark: SparkSession, base: str) -> DataFrame:
    return movers.mover_ranking(_staged(spark, base), AS_OF)


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    return movers.top_movers(_staged(spark, base), AS_OF)


def top_movers_daily(spark: SparkSession, base: str) -> DataFrame:
    return movers.top_movers_daily(_staged(spark, base))


# Serving

def price_series(spark: SparkSession, base: str) -> DataFrame:
    return serving.price_series(_raw(spark, base), RANGE_START, RANGE_END)


def ticks_in_range(spark: SparkSession, base: str) -> DataFrame:
    return serving.ticks_in_range(_raw(spark, base), RANGE_START, RANGE_END)


def average_series(spark: SparkSession, base: str) -> DataFrame:
    ticks = serving.ticks_in_range(_raw(spark, base), RANGE_START - LONGEST_FRAME, RANGE_END)
    mart = rolling.moving_averages(ticks.where(F.col("symbol") == SERIES_SYMBOL))
    return serving.average_series(mart, SERIES_SYMBOL, RANGE_START, RANGE_END)


def movers_board(spark: SparkSession, base: str) -> DataFrame:
    return serving.movers_board(movers.top_movers(_staged(spark, base), AS_OF))


def spike_counts(spark: SparkSession, base: str) -> DataFrame:
    ticks = serving.ticks_in_range(_raw(spark, base), RANGE_START - LONGEST_FRAME, RANGE_END)
    return serving.spike_counts(rolling.volume_spikes(ticks), RANGE_START, RANGE_END)


def spike_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    return serving.spike_counts_daily(rolling.volume_spikes(_staged(spark, base)))


def symbol_options(spark: SparkSession, base: str) -> DataFrame:
    return serving.symbol_options(_staged(spark, base))


def tick_count(spark: SparkSession, base: str) -> DataFrame:
    return serving.tick_count(_raw(spark, base))


# Quality

def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_report(_staged(spark, base), _accepted(spark, base))


def check_unique_id(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_staged(spark, base), "id")


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_not_null(_staged(spark, base))


def check_accepted_symbols(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_accepted(_staged(spark, base), _accepted(spark, base))


def check_positive_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_positive(_staged(spark, base))


def duplicate_staged_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_staged_keys(_staged(spark, base))


def watchlist_symbols(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return parse_watchlists(read_named(spark, base, "watchlists"))


# Ingest (batch)

def _messages(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_named(spark, base, "tick_messages")


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return ingest.classify(_messages(spark, base))


def decoded_tick_messages(spark: SparkSession, base: str) -> DataFrame:
    return ingest.decoded_messages(_classified(spark, base))


def coerced_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ingest.coerced_ticks(_classified(spark, base))


def rejected_tick_messages(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rejected_messages(_classified(spark, base))


def _winners(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    classified = _classified(spark, base)
    return classified, ingest.resolve(classified, _raw(spark, base))


def new_tick_rows(spark: SparkSession, base: str) -> DataFrame:
    _, winners = _winners(spark, base)
    return ingest.new_tick_rows(winners, F.current_timestamp())


def ingest_outcomes(spark: SparkSession, base: str) -> DataFrame:
    classified, winners = _winners(spark, base)
    return ingest.outcomes(classified, winners)


def ingest_status(spark: SparkSession, base: str) -> DataFrame:
    return ingest.status_before_load(_classified(spark, base), _raw(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    _, winners = _winners(spark, base)
    return ingest.late_arrivals(winners, LATE_LAG_SECONDS)


def arrival_delay_by_hour(spark: SparkSession, base: str) -> DataFrame:
    _, winners = _winners(spark, base)
    return ingest.arrival_delay_by_hour(winners, LATE_LAG_SECONDS)


def discarded_corrections(spark: SparkSession, base: str) -> DataFrame:
    return ingest.discarded_corrections(_classified(spark, base), _raw(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return ingest.quarantine_summary(_classified(spark, base))


def watchlist_coverage_daily(spark: SparkSession, base: str) -> DataFrame:
    return serving.watchlist_coverage_daily(_staged(spark, base), _accepted(spark, base))


def ticks_by_month(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ticks_by_month(ingest.ingest(_messages(spark, base), _raw(spark, base), F.current_timestamp()))


def _seeded_table(spark: SparkSession, base: str, run: str, with_candles: bool = False) -> str:
    table = f"{run}/ticks"
    sinks.seed_tick_table(_raw(spark, base), table, with_candles)
    return table


def ingest_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Load the messages into a tick table that starts as the stored ticks; returns the whole table."""
    run = new_run_dir(spark, "ingest_ticks")
    table = _seeded_table(spark, base, run)
    loader.load_messages(spark, _messages(spark, base), table, lit_instant(now_utc()),
                         quarantine=f"{run}/quarantine", status=f"{run}/status")
    return sinks.read_tick_table(spark, table)


# Refresh and full run

def refresh_marts(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "refresh_marts")
    return refresh.refresh_marts(spark, _raw(spark, base), f"{run}/marts", AS_OF)


def mart_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the marts from the stored ticks, then report how fresh each published mart is."""
    run = new_run_dir(spark, "mart_freshness")
    refresh.refresh_marts(spark, _raw(spark, base), f"{run}/marts", AS_OF)
    return refresh.mart_freshness(spark, f"{run}/marts")


def full_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled run's step report; failing checks are reported rather than raised here."""
    run = new_run_dir(spark, "full_refresh_run")
    return refresh.full_refresh_run(spark, _raw(spark, base), _accepted(spark, base), f"{run}/marts", AS_OF,
                                    status=ingest_status(spark, base), fail_on_check=False)


def ingest_and_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Grow the tick table from the messages, rebuild the marts over it, run the checks."""
    run = new_run_dir(spark, "ingest_and_refresh")
    table = _seeded_table(spark, base, run)
    loader.load_messages(spark, _messages(spark, base), table, lit_instant(now_utc()),
                         quarantine=f"{run}/quarantine", status=f"{run}/status")
    grown = sinks.read_tick_table(spark, table)
    refresh.full_refresh_run(spark, grown, _accepted(spark, base), f"{run}/marts", AS_OF,
                             status=spark.read.parquet(f"{run}/status"), fail_on_check=False)
    return refresh.read_mart(spark, f"{run}/marts", "moving_average")


def incremental_mart_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load the messages into a table whose marts are built, then update the marts; returns the rows that changed."""
    run = new_run_dir(spark, "incremental_mart_refresh")
    table = _seeded_table(spark, base, run)
    refresh.refresh_marts(spark, sinks.read_tick_table(spark, table), f"{run}/marts", AS_OF)
    load = loader.load_messages(spark, _messages(spark, base), table, lit_instant(now_utc()))
    return refresh.update_marts(spark, sinks.read_tick_table(spark, table), f"{run}/marts", load.months)


def _table_with_marts(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    table = _seeded_table(spark, base, run)
    refresh.refresh_marts(spark, sinks.read_tick_table(spark, table), f"{run}/marts", AS_OF)
    return table, f"{run}/marts"


def recover_missed_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Load the messages, then fill what the tick table still misses from the bar history; returns the recovered ticks."""
    table, marts = _table_with_marts(spark, base, "recover_missed_ticks")
    recovered = repair.recover_missed_ticks(spark, _messages(spark, base), consolidated_bars(spark, base), _accepted(spark, base), table, lit_instant(now_utc()), marts)
    return recovered.select("symbol", "event_timestamp", "price", "volume", "event_month")


def apply_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Load the messages, then put in the last version of every tick; returns the tick table."""
    table, marts = _table_with_marts(spark, base, "apply_corrections")
    return repair.apply_corrections(spark, _messages(spark, base), table, lit_instant(now_utc()), marts)


# Bars and quote snapshots

def _bars(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_named(spark, base, "minute_bars")


def bars_for_day(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.bars_for_day(_bars(spark, base), BARS_DAY)


def wide_bars_to_long(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return snapshots.wide_bars_to_long(read_named(spark, base, "bar_frames"))


def _history(spark: SparkSession, base: str) -> DataFrame:
    return bars.consolidated_bars(_bars(spark, base), wide_bars_to_long(spark, base))


def consolidated_bars(spark: SparkSession, base: str) -> DataFrame:
    """Write the bar history of all fetches, long and wide, as a table; returns the table."""
    table = f"{new_run_dir(spark, 'consolidated_bars')}/bars"
    sinks.write_bar_history(_history(spark, base), table)
    return spark.read.parquet(table).select(*bars.HISTORY_COLUMNS)


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return bars.daily_bars(_history(spark, base))


def watchlist_correlations(spark: SparkSession, base: str) -> DataFrame:
    return bars.correlations(_history(spark, base), _accepted(spark, base))


def audit_tick_prices(spark: SparkSession, base: str) -> DataFrame:
    return bars.audited_ticks(_staged(spark, base), _history(spark, base))


def watchlist_index(spark: SparkSession, base: str) -> DataFrame:
    return bars.watchlist_index(_staged(spark, base), _accepted(spark, base))


def drop_empty_bars(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.drop_empty_bars(_bars(spark, base))


def watched_bars(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.watched_bars(_bars(spark, base), _accepted(spark, base))


def latest_close(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.latest_close(_bars(spark, base))


def last_positive_volume(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.last_positive_volume(_bars(spark, base))


def quote_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.quote_snapshots(_bars(spark, base), _accepted(spark, base))


def skipped_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.skipped_snapshots(_bars(spark, base), _accepted(spark, base))


def missing_watched_symbols(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.missing_watched_symbols(_bars(spark, base), _accepted(spark, base))


def publish_quote_messages(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot messages, also written keyed by symbol to a file topic in a fresh run folder."""
    run = new_run_dir(spark, "publish_quote_messages")
    messages = snapshots.quote_messages(snapshots.quote_snapshots(_bars(spark, base), _accepted(spark, base)))
    topic = publishing.publish_messages(messages, f"{run}/topic")
    return publishing.read_published_messages(spark, topic).select("fetch_id", "key", "value")


def snapshot_to_stored_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot every fetch, publish the messages, load them into an empty tick table."""
    run = new_run_dir(spark, "snapshot_to_stored_ticks")
    table = publishing.snapshots_to_table(spark, _bars(spark, base), _accepted(spark, base), run,
                                          lit_instant(now_utc()))
    return sinks.read_tick_table(spark, table).select("symbol", "price", "volume", "event_timestamp", "event_month")


# Streaming

def _stream_load(spark: SparkSession, base: str, name: str, on_error: str = "quarantine", with_candles: bool = False) -> StreamIngest:
    run = new_run_dir(spark, name)
    table = _seeded_table(spark, base, run, with_candles)
    return StreamIngest(spark, table, f"{run}/stream", on_error=on_error)


def stream_ingest_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Stream the tick topic into a table that starts as the stored ticks; returns the final table."""
    load = _stream_load(spark, base, "stream_ingest_ticks")
    load.run_available(table_path(base, "tick_messages"))
    return load.ticks()


def ingest_restart_replay(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream, restart it from its checkpoint, then replay the topic from the start with a
    new checkpoint over the loaded table; the final table is what one run gives."""
    load = _stream_load(spark, base, "ingest_restart_replay")
    source = table_path(base, "tick_messages")
    load.run_available(source)
    load.run_available(source)
    replay = StreamIngest(spark, load.table, load.work, checkpoint=f"{load.work}/replay-checkpoint")
    replay.run_available(source)
    return load.ticks()


def ingest_fail_on_error(spark: SparkSession, base: str) -> DataFrame:
    """Strict streaming load: stops at the first batch holding an invalid record; returns the table."""
    load = _stream_load(spark, base, "ingest_fail_on_error", on_error="fail")
    try:
        load.run_available(table_path(base, "tick_messages"))
    except StreamingQueryException as exc:
        if loader.InvalidMessage.__name__ not in str(exc):
            raise
        refresh.log.warning("strict load stopped at an invalid record")
    return load.ticks()


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    load = _stream_load(spark, base, "stream_quarantine")
    load.run_available(table_path(base, "tick_messages"))
    return load.quarantined()


def stream_ingest_status(spark: SparkSession, base: str) -> DataFrame:
    load = _stream_load(spark, base, "stream_ingest_status")
    load.run_available(table_path(base, "tick_messages"))
    return load.status()


def stream_minute_candles(spark: SparkSession, base: str) -> DataFrame:
    """Stream the tick topic into a table that keeps candles; returns the candles."""
    load = _stream_load(spark, base, "stream_minute_candles", with_candles=True)
    load.run_available(table_path(base, "tick_messages"))
    return load.candles()


def compact_storage(spark: SparkSession, base: str) -> DataFrame:
    """Load the messages in one batch per topic partition with storage upkeep after each; returns the tick table."""
    load, messages = _stream_load(spark, base, "compact_storage"), _messages(spark, base)
    for batch, row in enumerate(sorted(messages.select("partition").distinct().collect())):
        load.process_batch(messages.where(F.col("partition") == row.partition), batch)
        load.upkeep(keep_seconds=0)
    return load.ticks()


def stream_quote_snapshots(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    run = new_run_dir(spark, "stream_quote_snapshots")
    publisher = StreamSnapshots(spark, run, _accepted(spark, base))
    publisher.run_available(table_path(base, "minute_bars"))
    return publisher.messages()


def scheduled_mart_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into the tick table while rebuilding the marts on a schedule; returns the
    moving-average mart of the last refresh, taken after the final record was stored."""
    load = _stream_load(spark, base, "scheduled_mart_refresh")
    marts = f"{load.work}/marts"
    query = load.start(table_path(base, "tick_messages"), available_now=True)
    refresh_on_schedule(query, lambda: refresh.refresh_marts(spark, load.ticks(), marts, AS_OF),
                        REFRESH_EVERY_SECONDS)
    if query.exception() is not None:
        raise query.exception()
    return refresh.read_mart(spark, marts, "moving_average")
