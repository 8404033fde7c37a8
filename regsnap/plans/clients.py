"""Jobs over the bank's clients: matching, change detection, the dated history and its replay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.functions.inn import inn_state
from regsnap.functions.joins import join_checked, join_spread
from regsnap.functions.windows import checkpoint_df
from regsnap.operators import clients as C
from regsnap.operators.graph import connected_components
from regsnap.operators.history_repair import repaired_history
from regsnap.operators.history_store import SEED_STEP, HistoryStore, ReleaseRefused, as_date
from regsnap.operators.replay import replay_changes
from regsnap.plans.common import (SnapshotStore, first_release, job, kept, release_list, snapshot_store, snapshots,
                                  table)
from regsnap.plans.register import late_rows


def _institutions(spark, data_dir):
    return table(spark, data_dir, tables.INSTITUTIONS)


def _history(spark, data_dir):
    return table(spark, data_dir, tables.CATEGORY_HISTORY).select(*C.HISTORY_COLUMNS).distinct()


@job
def match_clients(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    r = release_date or first_release(spark, data_dir)
    m = C.match_clients(snapshots(spark, data_dir, r), _institutions(spark, data_dir))
    return m.drop("release_date")


@job
def detect_category_changes(spark: SparkSession, data_dir: str, release_date=None, history: DataFrame = None):
    r = release_date or first_release(spark, data_dir)
    m = C.match_clients(snapshots(spark, data_dir, r), _institutions(spark, data_dir))
    h = history if history is not None else _history(spark, data_dir)
    return C.detect_changes(m, h, r)


@job
def apply_release_changes(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """Upsert one release's changes into a stored history seeded from category_history. When the
    starting history, the clients or an applied release have changed since, the steps that depend on
    them are done again; a release older than the newest applied one is refused."""
    r = release_date or first_release(spark, data_dir)
    start, inst = _history(spark, data_dir), _institutions(spark, data_dir).select("institution_id", "inn")
    store = HistoryStore(spark, session.state_root(spark, data_dir, "apply-history"))
    steps = store.completed_steps()
    if r and steps and as_date(r) not in steps and as_date(r) < steps[-1]:
        raise ReleaseRefused(f"release {r} is older than the newest applied release {steps[-1]}")
    seed, clients_now = _digest(start), _digest(inst)
    wanted = sorted({*steps, *([as_date(r)] if r else [])})
    stores = {d: snapshot_store(spark, data_dir, d) for d in wanted}
    sources = {d: f"{stores[d].loads().get(d)}/{clients_now}" for d in wanted}
    store.rewind({SEED_STEP: seed} | {d: sources[d] for d in steps})
    store.seed(start, seed)
    for d in wanted:
        if d not in store.completed_steps():
            store.apply(C.match_clients(stores[d].snapshot(d), inst), d, sources[d])
    return store.current()


def _digest(df: DataFrame) -> str:
    """Changes when the rows do, whatever their order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def _replay(spark: SparkSession, data_dir: str, name: str, snapshot: DataFrame, loads: dict,
            stepwise: bool = False) -> HistoryStore:
    """Advance the history stored under `name` through the releases in `snapshot`, in date order.
    `loads` names what each release's rows come from: the replay resumes after the last step that
    is still valid."""
    start, inst = _history(spark, data_dir), _institutions(spark, data_dir).select("institution_id", "inn")
    source = f"{_digest(start)}/{_digest(inst)}"
    sources = {r: loads[r] for r in release_list(snapshot)}
    store = HistoryStore(spark, session.state_root(spark, data_dir, name))
    store.rewind({SEED_STEP: source} | sources)
    store.seed(start, source)
    done = store.completed_steps()
    pending = [r for r in sources if r not in done]
    if stepwise:
        for r in pending:
            store.apply(C.match_clients(snapshot.filter(F.col("release_date") == F.lit(r)), inst), r, sources[r])
    elif pending:
        matched = C.match_clients(snapshot.filter(F.col("release_date").isin(pending)), inst)
        store.apply_run(replay_changes(matched, store.current(), pending), pending, sources)
    return store


@job
def replayed_store(spark: SparkSession, data_dir: str, stepwise: bool = False) -> HistoryStore:
    """Advance the stored history through every non-empty release in date order, resuming before
    the first release that is new or has changed.

    By default all pending releases are replayed in one pass (`replay.replay_changes`) and
    stored per release; `stepwise=True` runs one match-detect-apply step per release, each
    reading the history the previous step stored. Both store the same tables.
    """
    snaps = snapshot_store(spark, data_dir)
    return _replay(spark, data_dir, "replay-stepwise" if stepwise else "replay-history", snaps.snapshot(), snaps.loads(),
                   stepwise)


@job
def history_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clients' whole history as it stood after each release, from the stored steps."""
    store = replayed_store(spark, data_dir)
    return store.after_each(store.completed_steps())


@job
def correct_history_for_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows that were wrong because files landed after the next release had started
    ('withdraw'), and the rows that replace them ('add').

    The history without late files is replayed and stored on its own; only the releases that have
    such files are parsed again. The corrections and the corrected history are kept as tables.
    """
    files, snaps = table(spark, data_dir, tables.REGISTER_FILES), snapshot_store(spark, data_dir)
    late = checkpoint_df(late_rows(files.select("file_key", "release_date", "landed_at")).select("file_key", "release_date"))
    affected = release_list(late)
    in_time = SnapshotStore(spark, session.state_root(spark, data_dir, "snapshots-in-time"))
    in_time.ensure(join_checked(files.filter(F.col("release_date").isin(affected)), late.select("file_key"), "file_key",
                                "left_anti"))
    snapshot = snaps.snapshot().filter(~F.col("release_date").isin(affected)).unionByName(in_time.snapshot())
    before = checkpoint_df(_replay(spark, data_dir, "replay-in-time", snapshot, snaps.loads() | in_time.loads())
                           .current().distinct())
    after = checkpoint_df(replayed_store(spark, data_dir).current().distinct())
    fixes = kept(before.subtract(after).select(F.lit("withdraw").alias("action"), "*").unionByName(
        after.subtract(before).select(F.lit("add").alias("action"), "*")), data_dir, "history-corrections")
    kept(before.subtract(fixes.filter("action = 'withdraw'").drop("action")).unionByName(
        fixes.filter("action = 'add'").drop("action")), data_dir, "corrected-history")
    return fixes


@job
def repair_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated history without repeated, inverted or overlapping intervals, kept as a table."""
    return kept(repaired_history(table(spark, data_dir, tables.CATEGORY_HISTORY)), data_dir, "repaired-history")


@job
def suggest_client_inns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxpayer numbers of registered businesses named like a client whose own is missing or unknown."""
    recs = snapshot_store(spark, data_dir).records().filter("accepted")
    return C.suggest_inns(_institutions(spark, data_dir), recs)


@job
def replay_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_store(spark, data_dir).current()


@job
def change_feed_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = replayed_store(spark, data_dir).changes()
    return ch.select("release_date", "institution_id", "inn", "category", "date_start", "date_end", "change_type",
                     "source_file", "ret_val")


@job
def monthly_client_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    store = replayed_store(spark, data_dir)
    h = store.current()
    months = [_dt.date(r.year, r.month, 1) for r in release_list(snapshot_store(spark, data_dir).snapshot())]
    ends = F.explode(F.array(*[F.last_day(F.lit(m)) for m in sorted(set(months))]))
    # Each interval row is fanned out to the (short) list of month ends it covers.
    rows = h.withColumn("month_end", ends).filter(
        (F.col("date_start") <= F.col("month_end")) & (F.col("date_end").isNull() | (F.col("date_end") > F.col("month_end"))))
    return (rows.groupBy("month_end", "institution_id").agg(F.max(F.struct("date_start", "category", "inn")).alias("_b"))
            .select("month_end", "institution_id", F.col("_b.inn").alias("inn"), F.col("_b.category").alias("category")))


@job
def history_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    d = as_of or first_release(spark, data_dir)
    history = table(spark, data_dir, tables.CATEGORY_HISTORY).select(*C.HISTORY_COLUMNS)
    # Without a landed release there is no date to ask for.
    return C.history_as_of(history if d else history.limit(0), d or _dt.date.min)


@job
def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.history_integrity(table(spark, data_dir, tables.CATEGORY_HISTORY).select(*C.HISTORY_COLUMNS))


@job
def client_register_status(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = snapshots(spark, data_dir)
    m = C.match_clients(snaps, _institutions(spark, data_dir))
    return C.client_register_status(m, _institutions(spark, data_dir), release_list(snapshot_store(spark, data_dir)
                                                                                     .snapshot()))


@job
def shared_inn_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.shared_inns(_institutions(spark, data_dir))


@job
def client_inn_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.inn_quality(_institutions(spark, data_dir), C.register_inns(snapshots(spark, data_dir)))


@job
def inn_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = C.register_inns(snapshots(spark, data_dir)).select(F.lit("register").alias("source"), "inn")
    cli = (_institutions(spark, data_dir).select(F.lit("clients").alias("source"), C.trimmed_inn(F.col("inn")).alias("inn"))
           .filter(F.col("inn").isNotNull()).distinct())
    both = reg.unionByName(cli)
    return both.select("source", "inn", inn_state(F.col("inn")).alias("state"))


@job
def lookup_register_by_inn(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lookup_by_inn(snapshots(spark, data_dir), _institutions(spark, data_dir))


@job
def enrich_clients_from_register(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = snapshot_store(spark, data_dir).records().filter(F.col("accepted"))
    return C.enrich_clients(recs, _institutions(spark, data_dir))


@job
def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = _institutions(spark, data_dir).select("institution_id", "inn")
    hist = table(spark, data_dir, tables.CATEGORY_HISTORY).select("institution_id", "inn")
    edges = (inst.unionByName(hist).select("institution_id", C.trimmed_inn(F.col("inn")).alias("inn"))
             .filter(F.col("inn").isNotNull()).distinct())
    nodes = inst.select("institution_id").unionByName(hist.select("institution_id")).distinct()
    labels = connected_components(nodes, edges)
    inns = edges.join(labels, "institution_id").select("group_id", "inn").distinct().groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_inns"))
    groups = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).join(inns, "group_id", "left")
    return (_institutions(spark, data_dir).select("institution_id").join(labels, "institution_id")
            .transform(lambda rows: join_spread(rows, groups, ["group_id"], ["institution_id"]))
            .select("institution_id", "group_id", "group_size", F.coalesce("n_inns", F.lit(0)).alias("n_inns")))


# DuckDB statements of the history and client-list jobs, used to test them.
HISTORY_AS_OF_SQL = """
WITH d AS (SELECT min(release_date) AS d FROM register_files),
v AS (SELECT DISTINCT institution_id, inn, category, date_start, date_end FROM category_history),
ok AS (SELECT v.* FROM v, d WHERE date_start <= d.d AND (date_end IS NULL OR date_end > d.d))
SELECT institution_id, arg_max(inn, (date_start, category)) AS inn,
       arg_max(category, (date_start, category)) AS category, count(*) AS n_valid
FROM ok GROUP BY institution_id
"""

HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT institution_id, inn, category, date_start, date_end FROM category_history),
d AS (SELECT DISTINCT * FROM h),
n AS (SELECT institution_id, count(*) AS n_rows FROM h GROUP BY 1),
p AS (SELECT *, row_number() OVER () AS rid FROM d WHERE NOT (date_end IS NOT NULL AND date_end <= date_start)),
o AS (SELECT a.institution_id, count(*) AS n_overlaps FROM p a JOIN p b
        ON a.institution_id = b.institution_id AND a.rid < b.rid
       AND a.date_start < coalesce(b.date_end, DATE '9999-12-31')
       AND b.date_start < coalesce(a.date_end, DATE '9999-12-31')
      GROUP BY 1),
s AS (SELECT institution_id, count(*) AS n_distinct,
             count(*) FILTER (WHERE date_end IS NULL) AS n_open,
             count(*) FILTER (WHERE date_end IS NOT NULL AND date_end <= date_start) AS n_inverted,
             count(DISTINCT nullif(trim(inn), '')) AS inn_variants
      FROM d GROUP BY 1)
SELECT s.institution_id, n.n_rows, n.n_rows - s.n_distinct AS n_duplicate_rows, s.n_open, s.n_inverted,
       coalesce(o.n_overlaps, 0) AS n_overlaps, s.inn_variants
FROM s JOIN n USING (institution_id) LEFT JOIN o USING (institution_id)
WHERE n.n_rows - s.n_distinct > 0 OR s.n_open > 1 OR coalesce(o.n_overlaps, 0) > 0 OR s.n_inverted > 0
   OR s.inn_variants > 1
"""

SHARED_INN_CLIENTS_SQL = """
SELECT trim(inn) AS inn, count(*) AS n_clients, list_sort(list(institution_id)) AS institution_ids
FROM institutions WHERE inn IS NOT NULL AND trim(inn) <> '' GROUP BY 1 HAVING count(*) >= 2
"""


@job
def release_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and change type of the replayed history: change rows and the categories
    the affected clients move into, a monitoring view of what each monthly load changed."""
    ch = replayed_store(spark, data_dir).changes()
    return (ch.groupBy("release_date", "change_type")
            .agg(F.count(F.lit(1)).alias("n_clients"),
                 F.count_if(F.col("category") == 1).alias("n_micro"),
                 F.count_if(F.col("category") == 2).alias("n_small"),
                 F.count_if(F.col("category") == 3).alias("n_medium")))
