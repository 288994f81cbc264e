"""Build, maintain and query a versioned history of payment events."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paychron import schemas
from paychron.functions.times import HOUR, MINUTE
from paychron.jobs import load, maintenance, merge, quality, repair
from paychron.operators import audit, reports
from paychron.operators.dedupe import DEDUP_TTL
from paychron.operators.enrichment import Dimensions
from paychron.operators.lateness import ALLOWED_LATENESS
from paychron.plans.catalog import discover_plans
from paychron.session import build_session
from paychron.sources.logs import START_POSITIONS, FileLog, KafkaLog
from paychron.sources.store import PaymentStore
from paychron.sources.tables import Overlay
from paychron.streaming.payment_history import PaymentHistoryStream
from paychron.streaming.running import running
from paychron.vocabulary import DEAD_LETTER_TOPIC, FEED_TOPIC, DEFAULT_VOCABULARY

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the streaming job, or resume it from the checkpoint in its store."""
    if options.kafka:
        log = KafkaLog(options.source)
        sinks = _build_kafka_sinks(options.source)
    else:
        log, sinks = FileLog(options.source), {}
    job = PaymentHistoryStream(
        spark,
        options.store,
        partial(_dimensions, spark, options),
        id_memory=options.id_memory,
        divert_after=options.lateness if options.divert_late else None,
        **sinks,
    )
    if options.adopt:
        job.adopt_stored_history()
    messages = log.read(spark, options.store, options.start)
    with running(job.start(messages, f"{options.every} seconds")) as query:
        if not options.catch_up:
            query.awaitTermination()


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and validate a new store from the full message log. Exits with 1 if a check fails."""
    log = KafkaLog(options.source) if options.kafka else FileLog(options.source)
    messages = log.read_all(spark)
    check_results = load.rebuild(messages, _dimensions(spark, options), options.target)
    log.note_as_read(messages, options.target)
    check_results.show()
    quality.require_passed(check_results)


def ingest_cdc(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a new store from change data capture (CDC) envelopes."""
    envelopes = spark.read.schema(schemas.CDC_ENVELOPES).parquet(options.source)
    load.ingest_envelopes(envelopes, _dimensions(spark, options), options.target)


def merge_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of typed events into a new or existing store."""
    events = spark.read.schema(schemas.EVENTS).parquet(options.source)
    merge.merge_events(
        PaymentStore(spark, options.store), events, _dimensions(spark, options)
    )


def resubmit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge dead letters made valid by new sources or currencies; write the rest to the target."""
    store = _open_store(spark, options)
    rejected_store = PaymentStore.create(spark, options.target)
    vocabulary = DEFAULT_VOCABULARY.extended(options.new_source, options.new_currency)
    merge.resubmit(
        store,
        store.dead_letters(),
        _dimensions(spark, options),
        vocabulary,
        rejected_store,
    )


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore a store's missing versions and closing rows from the change feed."""
    store = PaymentStore(spark, options.store)
    if options.feed:
        published = spark.read.schema(schemas.PUBLISHED_CHANGES).parquet(options.feed)
    elif store.has("feed"):
        published = store.published()
    else:
        raise FileNotFoundError(f"{options.store} holds no feed")
    merge.restore(store, published)


def correct_late(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the late events diverted by the stream into its existing tables."""
    store = _open_store(spark, options)
    corrections = repair.backfill_late_events(
        store, store.late.read(), _dimensions(spark, options)
    )
    logger.info(
        "inserted %d late events", corrections.where("old_version IS NULL").count()
    )


def repair_late(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a new store, backfilling events older than the watermark into the history."""
    store = _open_store(spark, options)
    dimensions = _dimensions(spark, options)
    events = spark.read.schema(schemas.EVENTS).parquet(options.source)
    repair.repair(
        store.history_log(), events, dimensions, options.watermark, options.target
    )
    PaymentStore(spark, options.target).take_side_tables(store)


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the quality checks and save the report. Exits with 1 if any check fails."""
    store = _open_store(spark, options).committed()
    since = options.now - options.look_back
    # The current table is stored as a log, so check the resolved view that readers see.
    tables = store.whole_log(), store.current(), store.dead_letters(since)
    check_results = quality.check_tables(*tables, since, options.target)
    check_results.show()
    quality.require_passed(check_results)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a new store without the superseded rows of the history and current tables."""
    store = _open_store(spark, options)
    compacted = maintenance.compact(
        store.history_log(), store.current_log(), options.target
    )
    compacted.take_side_tables(store)


def retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive expired history, drop expired dead letters, and print the retired file paths."""
    store = _open_store(spark, options)
    for file in maintenance.retain(store, options.now):
        print(store.path(file))


def tier(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the history partitioned into hot, warm, cold and archive storage tiers."""
    maintenance.tier(
        _open_store(spark, options).history_log(), options.now, options.target
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the history as JSON Lines for loading into an analytical database."""
    maintenance.export(_open_store(spark, options).history_log(), options.target)


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up a payment's current row, audit trail and point-in-time state."""
    store = _open_store(spark, options).committed()
    lookup_args = options.payment_id, options.source_system, options.as_of
    _write_or_show(
        audit.audit_payment(store.history_log(), store.current_log(), *lookup_args),
        options,
    )


def merchant_totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report a merchant's payments and rouble amounts for a period, by day and in total."""
    log = _open_store(spark, options).committed().history_log()
    _write_or_show(
        reports.merchant_period_report(
            log, options.merchant, options.since, options.until
        ),
        options,
    )


def status_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile a store's history, current table and feed by status, even while a stream runs."""
    store = _open_store(spark, options).committed()
    tables = store.whole_log(), store.current_log(), store.published()
    _write_or_show(reports.status_reconciliation(*tables), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined plan over a data directory, a store's committed tables, or both."""
    tables = _open_store(spark, options).committed().tables() if options.store else {}
    _write_or_show(
        discover_plans()[options.plan](spark, Overlay(tables, options.data)), options
    )


def build_parser() -> argparse.ArgumentParser:
    flag = {"action": "store_true"}
    required = {"required": True}
    repeatable = {"action": "append", "default": []}
    arguments = {
        "--source": {
            **required,
            "help": "Parquet input, or broker addresses with --kafka",
        },
        "--kafka": {
            **flag,
            "help": "use Kafka topics for messages, the feed and dead letters",
        },
        "--store": {**required, "help": "root folder of the history and its tables"},
        "--target": {**required, "help": "new folder to write to"},
        "--rates": {**required, "help": "Parquet table of exchange rates"},
        "--merchants": {**required, "help": "Parquet table of merchants"},
        "--start": {
            "choices": START_POSITIONS,
            "default": "latest",
            "help": "for the first run",
        },
        "--every": {"type": int, "default": 5, "help": "seconds between batches"},
        "--adopt": {
            **flag,
            "help": "go on from tables that were put into the store by hand",
        },
        "--id-memory": {"type": _hours, "default": DEDUP_TTL, "help": "in hours"},
        "--divert-late": {**flag, "help": "set late events aside for correct-late"},
        "--lateness": {
            "type": _minutes,
            "default": ALLOWED_LATENESS,
            "help": "in minutes",
        },
        "--feed": {
            "help": "Parquet table of published changes; by default the store's own feed"
        },
        "--payment-id": required,
        "--source-system": required,
        "--as-of": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "an instant, in UTC",
        },
        "--merchant": {**required, "help": "the merchant's id"},
        "--since": {
            **required,
            "type": _instant,
            "help": "start of the period, included",
        },
        "--until": {
            **required,
            "type": _instant,
            "help": "end of the period, not included",
        },
        "--catch-up": {**flag, "help": "stop once the log has been read"},
        "--new-source": {**repeatable, "help": "a source to allow as well"},
        "--new-currency": {**repeatable, "help": "a currency to allow as well"},
        "--watermark": {
            **required,
            "type": _instant,
            "help": "earlier events count as late",
        },
        "--now": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "the clock, in UTC",
        },
        "--look-back": {
            "type": _minutes,
            "default": quality.LOOKBACK,
            "help": "in minutes",
        },
        "plan": {
            "choices": sorted(discover_plans()),
            "metavar": "PLAN",
            "help": "%(choices)s",
        },
        "--data": {"help": "folder of the input tables"},
        "--output": {"help": "new folder for the result as Parquet"},
    }
    commands = {
        stream: "--source --kafka --store --rates --merchants --start --every --adopt --catch-up"
        " --id-memory --divert-late --lateness",
        rebuild: "--source --kafka --target --rates --merchants",
        ingest_cdc: "--source --target --rates --merchants",
        merge_events: "--source --store --rates --merchants",
        resubmit: "--store --target --rates --merchants --new-source --new-currency",
        restore: "--store --feed",
        correct_late: "--store --rates --merchants",
        repair_late: "--source --store --target --rates --merchants --watermark",
        check: "--store --target --now --look-back",
        compact: "--store --target",
        retain: "--store --now",
        tier: "--store --target --now",
        export: "--store --target",
        lookup: "--store --payment-id --source-system --as-of --output",
        merchant_totals: "--store --merchant --since --until --output",
        status_report: "--store --output",
        run: "plan --data --store --output",
    }
    parser = argparse.ArgumentParser(prog="python -m paychron", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, argument_names in commands.items():
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            action = subparser.add_argument(argument, **arguments[argument])
            action.required &= (command, argument) != (run, "--store")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("paychron").setLevel(logging.INFO)
        spark = build_session(f"paychron {options.command.__name__}")
    try:
        options.command(spark, options)
    except quality.ChecksFailed as exc:
        logger.error("failed checks: %s", exc)
        return 1
    return 0


def _open_store(spark: SparkSession, options: argparse.Namespace) -> PaymentStore:
    return PaymentStore.open(spark, options.store)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _dimensions(spark: SparkSession, options: argparse.Namespace) -> Dimensions:
    return Dimensions(
        spark.read.schema(schemas.EXCHANGE_RATES).parquet(options.rates),
        spark.read.schema(schemas.MERCHANTS).parquet(options.merchants),
    )


def _build_kafka_sinks(
    bootstrap_servers: str,
) -> dict[str, list[Callable[[DataFrame], None]]]:
    feed_log = KafkaLog(bootstrap_servers, FEED_TOPIC)
    dead_letter_log = KafkaLog(bootstrap_servers, DEAD_LETTER_TOPIC)
    return {
        "feed_sinks": [partial(feed_log.publish, key="payment_id")],
        "dead_letter_sinks": [partial(dead_letter_log.publish, key="original_offset")],
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _hours(text: str) -> timedelta:
    return float(text) * HOUR
