"""Landing, loading and table-maintenance jobs.

Each job reads a data folder, does its work as Spark jobs, writes its tables
under the session's shared folder (``spark.checkpoint.dir``) where it keeps
state, and returns the resulting DataFrame.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import audits
from marketlens.operators.curation import curate
from marketlens.operators.merge import merge_latest
from marketlens.operators.normalize import (
    normalize_quotes,
    normalized_columns,
    stamp_cycle,
    top_universe,
)
from marketlens.operators.quarantine import with_reasons
from marketlens.operators.sequence import carry_forward, running_max
from marketlens.operators.snapshot import load_preview
from marketlens.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from marketlens.session import run_dir, use_utc
from marketlens.sinks import storage
from marketlens.sinks.dashboard import refresh_panels, replace_dashboard, stored_panel_rows
from marketlens.sinks.tables import (
    landing_folder_name,
    read_history,
    read_snapshot,
    rebalanced,
    remove_superseded,
    replace_snapshot,
    write_history,
    write_landing,
)
from marketlens.sources.landing import (
    VERDICT_EMPTY,
    VERDICT_OK,
    conform_with_rejects,
    file_verdicts,
    parse_landed_lines,
    read_landing,
    validate_landing,
)
from marketlens.sources.market_api import fetch_pages, http_transport, read_market_pages, recorded_transport
from marketlens.sources.tables import read_table
from marketlens.streaming.ingest import IngestPaths

LOG = logging.getLogger("marketlens.loads")


# Normalisation and per-asset state.

def normalize_quotes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row normalised to the 16 snapshot columns."""
    return normalize_quotes(read_table(spark, data_dir, "market_quotes"))


def top_universe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 250 largest assets by cap in every cycle."""
    return top_universe(normalize_quotes(read_table(spark, data_dir, "market_quotes")), 250)


def upsert_latest_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every quote into a per-id current table and return it.

    The table lives under the shared folder. It is built in two merges: the
    cycles before the newest one first, then every quote, so the second merge
    meets stored rows and keeps each unless an incoming one is newer by
    (fetched_at, landed_at, position).
    """
    root = run_dir(spark, "current-quotes")
    quotes = read_table(spark, data_dir, "market_quotes")
    newest = quotes.select(F.max("fetched_at")).scalar()
    merge_latest(None, quotes.filter(F.col("fetched_at") < newest)).write.mode(
        "errorifexists"
    ).parquet(f"{root}/version=1")
    stored = spark.read.parquet(f"{root}/version=1")
    merge_latest(stored, quotes).write.mode("errorifexists").parquet(f"{root}/version=2")
    return spark.read.parquet(f"{root}/version=2").select(*SNAPSHOT_COLUMNS)


# Fetch audits.

def fetch_page_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle and page: attempts, success, last status, rows returned and stored."""
    return audits.fetch_page_audit(
        read_table(spark, data_dir, "fetch_requests"), read_table(spark, data_dir, "market_quotes")
    )


def missing_cycles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute slots never fetched completely."""
    return audits.missing_cycles(read_table(spark, data_dir, "fetch_requests"))


def late_cycles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles that first landed after a newer cycle had landed."""
    return audits.late_cycles(read_table(spark, data_dir, "market_quotes"))


def duplicate_quotes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets quoted more than once in one cycle."""
    return audits.duplicate_quotes(read_table(spark, data_dir, "market_quotes"))


# Landed files.

def landing_file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, verdict (ok, empty, bad) and first bad line."""
    use_utc(spark)
    return validate_landing(read_table(spark, data_dir, "landing_records"))


def conform_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the conforming landed files; each failing file and
    its first bad line are stored in a rejects table beside the run."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "landing_records")
    parsed = parse_landed_lines(lines).persist()
    base = run_dir(spark, "conformed")
    try:
        records, rejects = conform_with_rejects(lines, parsed)
        rejects.write.mode("errorifexists").parquet(f"{base}/rejects")
        records.write.mode("errorifexists").parquet(f"{base}/records")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/records")


def file_load_audit(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rows before, incoming and after loading each landed file in turn.

    Files load in (landed_at, file_name) order into a table that starts
    absent; an ``ok`` file replaces the table with its records, ``[]`` empties
    it, and a failing file changes nothing. The running table size is carried
    forward per day of landing, see :func:`carry_forward`. ``parsed`` reuses
    lines already parsed by :func:`parse_landed_lines`.
    """
    files = file_verdicts(parse_landed_lines(lines) if parsed is None else parsed)
    loaded = F.col("verdict").isin(VERDICT_OK, VERDICT_EMPTY)
    rows_in = (
        F.when(F.col("verdict") == VERDICT_OK, F.col("records"))
        .when(F.col("verdict") == VERDICT_EMPTY, F.lit(0))
        .cast("long")
    )
    files = files.select(
        "file_name", "landed_at", rows_in.alias("rows_in"), loaded.alias("loaded"),
        F.to_date("landed_at").alias("_day"),
    )
    order = ["landed_at", "file_name"]
    after = carry_forward(files, "rows_in", "_after", order, "_day", inclusive=True)
    both = carry_forward(after, "rows_in", "_before", order, "_day", inclusive=False)
    return both.select(
        "file_name",
        F.coalesce("_before", F.lit(0)).cast("long").alias("rows_before"),
        "rows_in",
        F.coalesce("_after", F.lit(0)).cast("long").alias("rows_after"),
        "loaded",
    )


def load_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, incoming and after loading each landed file in turn."""
    use_utc(spark)
    return file_load_audit(read_table(spark, data_dir, "landing_records"))


def load_landed_files(lines: DataFrame, table_root: str) -> DataFrame:
    """Load landed files into the snapshot table one after the other, in (landed_at, file_name) order, and return the table.

    Each file that conforms replaces the whole table by its records in one atomic step, and one that
    is only ``[]`` empties it; a failing file changes nothing. Rows before, incoming and after each load are logged
    and stored in ``<table_root>/_audit``, the first five rows by rank of each load in ``_preview``. The lines are
    parsed once, and stored by file so that a load reads only its own.
    """
    spark = lines.sparkSession
    parsed = parse_landed_lines(lines).persist()
    staged, folder = f"{table_root}/_records-{uuid.uuid4().hex[:12]}", F.sha2("file_name", 256).alias("file")
    try:
        records = parsed.filter(F.col("line_state") == "record").select(*SNAPSHOT_COLUMNS, folder)
        rebalanced(records, "file").write.partitionBy("file").parquet(staged)
        load_previews(parsed).write.mode("overwrite").parquet(f"{table_root}/_preview")
        files = file_verdicts(parsed).orderBy("landed_at", "file_name").select("file_name", "verdict", folder).collect()
    finally:
        parsed.unpersist()
    audit, created, after = [], set(), read_snapshot(spark, table_root).count()
    for file in files:
        before, rows_in = after, None
        if file.verdict in (VERDICT_OK, VERDICT_EMPTY):
            source = f"{staged}/file={file.file}"
            incoming = spark.read.schema(SNAPSHOT_SCHEMA).parquet(source) if file.verdict == VERDICT_OK else spark.createDataFrame([], SNAPSHOT_SCHEMA)
            rows_in = incoming.count()
            created.add(replace_snapshot(incoming, table_root))
            after = read_snapshot(spark, table_root).count()
            remove_superseded(spark, table_root, created)
        audit.append((file.file_name, before, rows_in, after, rows_in is not None))
        LOG.info("%s: rows before %s, incoming %s, after %s", *audit[-1][:4])
    spark.createDataFrame(audit, "file_name string, rows_before long, rows_in long, rows_after long, loaded boolean").write.mode("overwrite").parquet(f"{table_root}/_audit")
    storage.remove_own(spark, staged)
    table = read_snapshot(spark, table_root)
    for row in load_preview(table).collect():
        LOG.info("  %s. %s %s 24h %s cap %s", row["rank"], row["symbol"], row["price"], row["change_24h_pct"], row["market_cap"])
    return table


def load_previews(parsed: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` records by rank of every loaded file, as shown after a load."""
    ok_files = file_verdicts(parsed).filter(F.col("verdict") == VERDICT_OK).select("file_name")
    records = parsed.filter(F.col("line_state") == "record").join(ok_files, "file_name", "left_semi")
    w = Window.partitionBy("file_name").orderBy("market_cap_rank", "id")
    return (
        records.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= n)
        .select("file_name", F.col("market_cap_rank").alias("rank"), "symbol",
                F.col("current_price").alias("price"),
                F.col("price_change_pct_24h").alias("change_24h_pct"), "market_cap")
    )


def load_landing_file(spark: SparkSession, path: str, table_root: str, array: bool = False) -> int:
    """Replace the snapshot table with one landed file; returns the rows loaded.

    The file is read and checked first (``read_landing`` fails on a missing
    file or a record that does not conform), so a bad file leaves the
    previous snapshot current. A file holding only ``[]`` empties the table.
    """
    records = read_landing(spark, path, array=array).persist()
    try:
        replace_snapshot(records, table_root)
        return records.count()
    finally:
        records.unpersist()


def load_landed_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot table left after loading every landed file in landing order."""
    use_utc(spark)
    root = run_dir(spark, "snapshot")
    return load_landed_files(read_table(spark, data_dir, "landing_records"), root)


# History and landing of fetched cycles.

def append_history(history_root: str, incoming: DataFrame) -> None:
    """Append normalised cycles, replacing any cycle loaded again."""
    write_history(normalize_quotes(incoming), history_root)


def append_history_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history with ``snapshot_history``, append every cycle of
    ``market_quotes`` (a cycle already present is replaced), and return it."""
    use_utc(spark)
    root = run_dir(spark, "history")
    write_history(read_table(spark, data_dir, "snapshot_history"), root)
    append_history(root, read_table(spark, data_dir, "market_quotes"))
    return read_history(spark, root)


def curate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history as one clean row per asset and cycle, stored by day; logs how many rows were left out or merged."""
    use_utc(spark)
    root, report = run_dir(spark, "curated"), Observation("curation")
    rows = curate(read_table(spark, data_dir, "snapshot_history"), read_table(spark, data_dir, "market_quotes"), report)
    rebalanced(rows.withColumn("day", F.to_date("fetched_at")), "day").write.partitionBy("day").parquet(root)
    LOG.info("history curated: %s", report.get)
    return spark.read.parquet(root).select(*SNAPSHOT_COLUMNS)


def landable_requests(requests: DataFrame) -> DataFrame:
    """Successful requests of cycles whose every requested page has a 200."""
    complete = audits.cycle_completeness(requests).filter(
        F.col("pages_ok") == F.col("pages_requested")
    )
    return requests.filter(F.col("status_code") == audits.OK_STATUS).join(
        complete.select("cycle_at"), "cycle_at", "left_semi"
    )


def cycle_failures(requests: DataFrame) -> DataFrame:
    """Pages of failed cycles with their last status and up to 200
    characters of the error body."""
    pages = audits.page_outcomes(requests).filter(~F.col("succeeded"))
    last_body = requests.groupBy("cycle_at", "page").agg(
        F.max(F.struct("attempt", "body_prefix"))["body_prefix"].alias("body")
    )
    return pages.join(last_body, ["cycle_at", "page"]).select(
        "cycle_at", "page", "last_status", F.substring("body", 1, 200).alias("body_prefix")
    )


def land_cycles(requests: DataFrame, quotes: DataFrame, landing_root: str) -> DataFrame:
    """Land every complete cycle as JSON (one folder per cycle) and record
    the failed cycles, with status and body, in ``_failures``.

    Returns the landed cycles (cycle_at).
    """
    ok = landable_requests(requests)
    rows = quotes.join(ok.select("request_id", "cycle_at"), "request_id")
    landed = rows.select(*normalized_columns(rows), "cycle_at")
    write_landing(landed, landing_root, cycle_col="cycle_at")
    cycle_failures(requests).write.mode("overwrite").json(f"{landing_root}/_failures")
    return ok.select("cycle_at").distinct()


def land_market_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all complete cycles, then read the landed folders back."""
    use_utc(spark)
    root = run_dir(spark, "landing")
    land_cycles(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "market_quotes"),
        root,
    )
    return read_landed_records(spark, root).select(*SNAPSHOT_COLUMNS)


def read_landed_records(spark: SparkSession, landing_root: str, cycle: str | None = None) -> DataFrame:
    """Typed records of the landed files under ``landing_root``, with the
    cycle folder (``cycle``) each came from.

    The root is listed once and its ``cycle=`` folders become a partition
    column, so asking for one ``cycle`` reads that folder only. These files
    were written by this library, so a line that does not conform fails the read.
    """
    if not any(name.startswith("cycle=") for name in storage.list_names(spark, landing_root)):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).withColumn("cycle", F.lit(None).cast("string"))
    files = spark.read.text(landing_root)
    if cycle is not None:
        files = files.filter(F.col("cycle") == cycle)
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        "cycle",
    )
    parsed = parse_landed_lines(lines)
    unreadable = F.raise_error(F.concat(F.lit("landed line does not conform: "), F.col("file_name"))).cast("boolean")
    state = F.col("line_state")
    return parsed.filter(F.when(state == "bad", unreadable).otherwise(state == "record")).select(
        *SNAPSHOT_COLUMNS, F.col("cycle").cast("string").alias("cycle")
    )


def run_scheduled_cycles(
    spark: SparkSession, requests: DataFrame, quotes: DataFrame, base: str
) -> DataFrame:
    """Scheduled run over every cycle: land, then load the snapshot.

    Cycles run in cycle_at order; a cycle loads only if it landed, and each
    load replaces the snapshot whole, so the table ends with the newest
    landed cycle. The per-cycle load audit (rows before, incoming, after) is
    stored in ``<base>/load_audit``, and the landing folders this run created
    are removed once the load committed. Returns the snapshot table.
    """
    use_utc(spark)
    landing, table = f"{base}/landing", f"{base}/snapshot"
    landed = land_cycles(requests, quotes, landing)

    records = read_landed_records(spark, landing)
    per_cycle = records.groupBy("cycle").agg(F.count("*").alias("rows_in"))
    cycles = (
        landed.withColumn("cycle", landing_folder_name(F.col("cycle_at")))
        .join(per_cycle, "cycle", "left")
        .select("cycle_at", F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"))
        .withColumn("_day", F.to_date("cycle_at"))
    )
    audit = carry_forward(cycles, "rows_in", "_before", ["cycle_at"], "_day", inclusive=False)
    audit.select(
        "cycle_at", F.coalesce("_before", F.lit(0)).cast("long").alias("rows_before"),
        "rows_in", F.col("rows_in").alias("rows_after"),
    ).write.mode("overwrite").parquet(f"{base}/load_audit")

    newest = landed.select(landing_folder_name(F.max("cycle_at"))).first()[0]
    if newest is None:
        replace_snapshot(records.limit(0), table)
    else:
        replace_snapshot(read_landed_records(spark, landing, cycle=newest), table)
    storage.remove_own(spark, landing)
    return read_snapshot(spark, table)


def fetch_and_load_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot left after landing and loading every cycle in schedule order."""
    return run_scheduled_cycles(
        spark,
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "market_quotes"),
        run_dir(spark, "scheduled"),
    )


def refresh_dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the twelve dashboard datasets for every cycle of the history and
    return how many rows each dataset holds per cycle."""
    use_utc(spark)
    root = run_dir(spark, "dashboard")
    refresh_panels(normalize_quotes(read_table(spark, data_dir, "market_quotes")), root)
    return stored_panel_rows(spark, root)


def land_fetched_pages(pages: DataFrame, landing_root: str) -> None:
    """Land the cycles of ``pages`` (see :func:`fetch_pages`) as JSON, one folder per cycle.

    A cycle lands only if all its pages can be used. Its rows are stamped with the whole second
    in which the last page had arrived. Pages that can't be used are recorded in ``_failures``
    with their status and the first 200 characters of the body. ``pages`` is read several times, so it must be stored.
    """
    failed = pages.filter(F.col("error").isNotNull())
    failed.select("cycle_at", "page", "status", "error", "body_start").write.mode("overwrite").json(f"{landing_root}/_failures")
    whole = pages.join(failed.select("cycle_at").distinct(), "cycle_at", "left_anti")
    stamps = whole.groupBy("cycle_at").agg(F.date_trunc("second", F.max("received_at")).alias("fetched_at"))
    quotes = whole.select("cycle_at", F.explode("quotes").alias("quote")).join(stamps, "cycle_at").select("quote.*", "fetched_at", "cycle_at")
    write_landing(quotes.select(*normalized_columns(quotes), "cycle_at"), landing_root, cycle_col="cycle_at")


def fetch_recorded_pages(responses: DataFrame, path: str) -> DataFrame:
    """Fetch every page of every cycle from recorded answers of the market API, store the pages at ``path`` and return them.

    The recording stands in for the API: each request gets the next answer recorded for its page, and arrives when that one did.
    """
    answers = lambda *columns: F.array_sort(F.collect_list(F.struct("attempt", *columns)))
    recorded = responses.groupBy("cycle_at", "page").agg(answers("status_code", "body").alias("recorded"))
    fetched = fetch_pages(recorded, "recorded", lambda row: recorded_transport(row["recorded"]), wait=0)
    arrived = responses.groupBy("cycle_at", "page").agg(answers("received_at").alias("times"))
    fetched = fetched.drop("received_at").join(arrived, ["cycle_at", "page"]).withColumn("received_at", F.get("times", F.col("attempt") - 1)["received_at"])
    fetched.drop("times").write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)


def market_api_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page of every cycle from the recorded answers of the market API, land the complete cycles and return their records."""
    use_utc(spark)
    root = run_dir(spark, "api-pages")
    land_fetched_pages(fetch_recorded_pages(read_table(spark, data_dir, "api_responses"), f"{root}/pages"), f"{root}/landing")
    return read_landed_records(spark, f"{root}/landing").select(*SNAPSHOT_COLUMNS)


def run_outcomes(pages: DataFrame) -> DataFrame:
    """How the run of each cycle in ``pages`` (see :func:`fetch_pages`) ends, one row per ``cycle_at``.

    ``status`` is ``failed`` if a page can't be used, ``empty`` if no page holds an asset, else ``loaded``, with
    the number of ``rows`` and the stamp they load under. A failed run names its first page at fault, with
    the answer's status and first 200 characters.
    """
    fault = F.min(F.when(F.col("error").isNotNull(), F.struct("page", "status", "body_start")))
    runs = pages.groupBy("cycle_at").agg(
        fault.alias("fault"), F.sum(F.size("quotes")).alias("quotes"), F.date_trunc("second", F.max("received_at")).alias("stamp"))
    status = F.when(F.col("fault").isNotNull(), "failed").when(F.col("quotes") == 0, "empty").otherwise("loaded")
    loaded = F.col("status") == "loaded"
    return runs.withColumn("status", status).select(
        "cycle_at", "status", F.when(loaded, F.col("quotes")).otherwise(0).cast("long").alias("rows"), F.when(loaded, F.col("stamp")).alias("fetched_at"),
        F.col("fault.page").alias("failed_page"), F.col("fault.status").alias("failed_status"), F.col("fault.body_start").alias("response_start"))


def ingest_fetched_cycles(pages: DataFrame, root: str) -> DataFrame:
    """Land and load the fetched cycles into the tables under ``root``, and return one row per run (see :func:`run_outcomes`).

    Complete cycles land first, then all of them enter the history. The newest one becomes the
    snapshot unless the stored one is newer, and the dashboard follows it. A failed or
    empty run changes no table. ``snapshot_at`` is the newest cycle loaded up to each run.
    The runs are added to the ledger ``<root>/runs``. The landed files, which this call made, go once they have loaded.
    ``pages`` is read several times, so it must be stored.
    """
    spark, paths = pages.sparkSession, IngestPaths.under(root, with_panels=True)
    landing, ledger = run_dir(spark, "landing"), f"{root}/runs/batch={uuid.uuid4().hex}"
    land_fetched_pages(pages, landing)
    records = read_landed_records(spark, landing)
    stored = read_snapshot(spark, paths.snapshot).agg(F.max("fetched_at")).first()[0]
    newest = records.agg(F.max("fetched_at")).first()[0]
    if newest is not None:
        write_history(records, paths.history)
        if stored is None or newest >= stored:
            replace_snapshot(records.filter(F.col("fetched_at") == F.lit(newest)), paths.snapshot)
            replace_dashboard(read_snapshot(spark, paths.snapshot), paths.panels)
    runs = running_max(run_outcomes(pages).withColumn("_day", F.to_date("cycle_at")), "fetched_at", "snapshot_at", ["cycle_at"], "_day")
    runs.select(
        "cycle_at", "status", "rows", F.greatest("snapshot_at", F.lit(stored).cast("timestamp")).alias("snapshot_at"),
        "failed_page", "failed_status", "response_start",
    ).write.parquet(ledger)
    storage.remove_own(spark, landing)
    return spark.read.parquet(ledger)


def scheduled_ingest_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, land and load every cycle from the recorded answers of the market API, and report how each run ended."""
    use_utc(spark)
    root = run_dir(spark, "scheduled-ingest")
    return ingest_fetched_cycles(fetch_recorded_pages(read_table(spark, data_dir, "api_responses"), f"{root}/pages"), root)


def ingest_from_api(spark: SparkSession, url: str, root: str, pages: int = 1, connect=None) -> DataFrame:
    """Fetch the cycle that is due now from the market API and load it into the tables under ``root``; returns its run.

    ``connect`` is passed on to :func:`fetch_pages`.
    """
    use_utc(spark)
    now = int(datetime.now(timezone.utc).timestamp())
    due = spark.range(1, pages + 1).select(F.timestamp_seconds(F.lit(now - now % 600)).alias("cycle_at"), F.col("id").cast("int").alias("page"))
    path = run_dir(spark, "fetched")
    fetch_pages(due, url, **({"connect": connect} if connect else {})).write.parquet(path)
    return ingest_fetched_cycles(spark.read.parquet(path), root)


def quarantine_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store quotes whose own numbers can't be true apart from the others, and return them with the rules they break."""
    use_utc(spark)
    root = run_dir(spark, "checked-quotes")
    checked = with_reasons(read_table(spark, data_dir, "market_quotes"))
    checked.write.partitionBy("quarantined").parquet(root)
    return spark.read.schema(checked.schema).parquet(root).filter("quarantined").select("request_id", "position", "id", "fetched_at", "reasons")


def fetch_cycle(
    spark: SparkSession,
    url: str,
    landing_root: str,
    fetched_at: datetime | None = None,
    pages: int = 1,
    per_page: int = 250,
    transport=None,
) -> None:
    """Fetch one cycle from the market API and land it.

    Every row gets the same stamp ``fetched_at`` (whole UTC second), by default
    the time when all pages had arrived. The read fails as a whole if any page
    fails or holds a value that is no number, so nothing of a failed cycle lands.
    """
    use_utc(spark)
    raw = read_market_pages(spark, url, pages, per_page, transport=transport or http_transport).persist()
    try:
        raw.count()
        stamp = fetched_at or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
        write_landing(normalize_quotes(stamp_cycle(raw, stamp)), landing_root)
    finally:
        raw.unpersist()
