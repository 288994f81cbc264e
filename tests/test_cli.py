import pytest

from paychron import cli, schemas
from paychron.sources.store import PaymentStore
from paychron.streaming.monitors import StatusTotalsStream
from paychron.streaming.running import running
from tests.support import (
    at,
    event,
    events,
    create_df,
    with_offsets,
    read_json_records,
    message,
    collect_tuples,
)


@pytest.fixture
def command(spark, data_root, tmp_path):
    """Runs a command line, in which {tmp} and {dimensions} are filled in."""
    data_dir = data_root / "sf0.001"
    dimension_args = f"--rates {data_dir}/exchange_rates.parquet --merchants {data_dir}/merchants.parquet"

    def run(args):
        return cli.main(
            args.format(tmp=tmp_path, data=data_dir, dimensions=dimension_args).split(),
            spark,
        )

    return run


def test_store_lifecycle_end_to_end(spark, tmp_path, command):
    def run_on_store(args, exit_code=0):
        assert command(args + " --store {tmp}/live") == exit_code

    def merge_event(name, record):
        events(spark, [record]).write.parquet(f"{tmp_path}/{name}")
        run_on_store(f"merge-events --source {{tmp}}/{name} {{dimensions}}")

    def run_and_collect(args, *columns):
        name = args.split()[0]
        run_on_store(f"{args} --output {{tmp}}/{name}")
        return collect_tuples(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    records = [
        event("e1"),
        event("e2", 5, status="SETTLED"),
        event("e3", 9, currency="BYN"),
    ]
    messages_df = create_df(
        spark, schemas.MESSAGES, map(message, with_offsets(records))
    )
    store = PaymentStore(spark, f"{tmp_path}/live")
    four_years_s = 4 * 365 * 86400
    now_arg = f"--now {at(four_years_s):%FT%T}"

    messages_df.where("log_offset = 0").write.parquet(f"{tmp_path}/log")
    assert command("rebuild --source {tmp}/log --target {tmp}/live {dimensions}") == 0
    rebuilt_files = store.files_with("history", lambda df: df)
    # These events arrive after the rebuild but before the stream starts.
    messages_df.where("log_offset > 0").write.parquet(f"{tmp_path}/log", mode="append")
    run_on_store("stream --source {tmp}/log --every 0 --catch-up {dimensions}")
    run_on_store("resubmit --new-currency BYN --target {tmp}/uncured {dimensions}")
    merge_event("more", event("e4", 20, status="REVERSED"))
    assert collect_tuples(store.history(), "version", "event_id") == [
        (n, f"e{n}") for n in range(1, 5)
    ]
    run_on_store(f"check --target {{tmp}}/sound --now {at(60):%FT%T}")

    # Simulate losing all history written since the rebuild, then restore it from the change feed.
    store.retire(
        sorted(set(store.files_with("history", lambda df: df)) - set(rebuilt_files))
    )
    run_on_store(f"check --target {{tmp}}/damaged --now {at(60):%FT%T}", exit_code=1)
    run_on_store("restore")
    expected_end_times = [(1, at(5)), (2, at(9)), (3, at(20)), (4, None)]
    assert (
        collect_tuples(store.history(), "version", "effective_to") == expected_end_times
    )

    run_on_store(f"retain {now_arg}")
    assert store.history_log().isEmpty() and store.dead_letters().isEmpty()
    merge_event("last", event("e5", four_years_s, status="VOID", merchant_id="M"))
    run_on_store(f"check --target {{tmp}}/later {now_arg}")
    statuses = run_and_collect(
        "status-report", "status_normalized", "payments", "feed_payments"
    )
    assert statuses[0] == ("CANCELLED", 1, 1)
    lookup_args = (
        f"lookup --payment-id PAY-1 --source-system ACQUIRING --as-of {at(99):%FT%T}"
    )
    expected_sections = [("as_of", 4), ("current", 5), ("trail", 4), ("trail", 5)]
    assert run_and_collect(lookup_args, "section", "version") == expected_sections
    merchant_totals_args = (
        "merchant-totals --merchant M --since 2030-01-01 --until 2031-01-01"
    )
    assert run_and_collect(merchant_totals_args, "period_rub") == [(1500,)]
    assert run_and_collect("run current_state", "version") == [(5,)]

    stream = StatusTotalsStream(spark, f"{tmp_path}/totals")
    with running(stream.start(store.published_stream())):
        pass
    assert collect_tuples(
        stream.totals.read_last(), "status_normalized", "payments"
    ) == [("CANCELLED", 1)]

    run_on_store("compact --target {tmp}/compact")
    for args in ["check " + now_arg, "tier " + now_arg, "export"]:
        assert (
            command(args + " --store {tmp}/compact --target {tmp}/" + args.split()[0])
            == 0
        )
    assert len(read_json_records(tmp_path / "export")) == 2


def test_stream_continues_version_numbering_after_late_event_backfill(
    spark, tmp_path, command
):
    records = [
        event("e1", 900),
        event("late", 901, 0, status="B"),
        event("e2", 902, status="C"),
    ]
    messages_df = create_df(
        spark, schemas.MESSAGES, map(message, with_offsets(records))
    )
    stream_args = (
        "stream --source {tmp}/log --start earliest --every 0 --catch-up --divert-late"
    )
    for offset, args in [
        (0, stream_args),
        (1, stream_args),
        (-1, "correct-late"),
        (2, stream_args),
    ]:
        messages_df.where(f"log_offset = {offset}").write.parquet(
            f"{tmp_path}/log", mode="append"
        )
        assert command(args + " --store {tmp}/live {dimensions}") == 0
    store = PaymentStore(spark, f"{tmp_path}/live")
    assert collect_tuples(store.history(), "version", "event_id") == [
        (1, "late"),
        (2, "e1"),
        (3, "e2"),
    ]
    assert collect_tuples(store.counters.read(), "late", by=["batch_id"]) == [
        (0,),
        (1,),
        (0,),
    ]


def test_rebuild_exits_nonzero_when_quality_checks_fail(spark, tmp_path, command):
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        map(message, with_offsets([event(status="unheard of")])),
    )
    messages_df.write.parquet(f"{tmp_path}/log")
    assert command("rebuild --source {tmp}/log --target {tmp}/live {dimensions}") == 1


def test_run_executes_named_plan_and_rejects_unknown_plan(spark, tmp_path, command):
    assert command("run dead_letters_by_code --data {data} --output {tmp}/codes") == 0
    assert spark.read.parquet(f"{tmp_path}/codes").count() > 0
    with pytest.raises(SystemExit):
        command("run no_such_plan --data {data}")


def test_check_raises_for_missing_store(command):
    with pytest.raises(FileNotFoundError):
        command("check --store {tmp}/nowhere --target {tmp}/report")
