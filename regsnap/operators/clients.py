"""Matching the bank's clients to register rows and tracking their dated categories.

match -> detect -> apply is one release step: the register's INNs are matched to clients,
compared with each client's open history interval, and the resulting change rows close and
open intervals. Every step is an equi-join on INN or institution_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_dmy
from regsnap.functions.inn import is_well_formed
from regsnap.functions.joins import join_spread
from regsnap.functions.windows import running_sum
from regsnap.functions.text import trim_spaces

HISTORY_COLUMNS = ["institution_id", "inn", "category", "date_start", "date_end"]
CHANGE_COLUMNS = ["institution_id", "change_type", "inn", "category", "date_start", "date_end", "source_file"]


def trimmed_inn(c: Column) -> Column:
    """INN as compared: spaces trimmed; NULL when nothing is left."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def register_keys(snapshot: DataFrame) -> DataFrame:
    """Per (release_date, inn): the winning register row among rows naming that INN (as
    inn_ip or inn_ul): greatest (included_on, source_file, category), NULL dates lowest."""
    keyed = (snapshot.select("release_date", "category", "source_file",
                             parse_dmy("included_raw").alias("included_on"),
                             F.explode(F.array("inn_ip", "inn_ul")).alias("inn"))
             .filter(F.coalesce(F.col("inn"), F.lit("")) != ""))
    best = F.max(F.struct("included_on", "source_file", "category"))
    return (keyed.groupBy("release_date", "inn").agg(best.alias("_b"))
            .select("release_date", "inn", F.col("_b.category").alias("category"),
                    F.col("_b.included_on").alias("included_on"), F.col("_b.source_file").alias("source_file")))


def client_keys(institutions: DataFrame) -> DataFrame:
    return (institutions.select("institution_id", trimmed_inn(F.col("inn")).alias("inn"))
            .filter(F.col("inn").isNotNull()))


def match_clients(snapshot: DataFrame, institutions: DataFrame) -> DataFrame:
    """Clients whose trimmed INN equals a register key, per release present in `snapshot`. An INN that
    very many clients share is spread over several tasks.
    Columns: release_date, institution_id, inn, category, included_on, source_file."""
    return join_spread(client_keys(institutions), register_keys(snapshot), ["inn"], ["institution_id"]).select(
        "release_date", "institution_id", "inn", "category", "included_on", "source_file")


def open_rows(history: DataFrame) -> DataFrame:
    """Each client's open interval (date_end NULL): the latest date_start, then the higher
    category. Also the client's greatest date_end over all its rows."""
    best_open = F.max(F.when(F.col("date_end").isNull(), F.struct("date_start", "category", "inn")))
    return (history.groupBy("institution_id")
            .agg(best_open.alias("_o"), F.max("date_end").alias("max_end"))
            .select("institution_id", F.col("_o.date_start").alias("open_start"),
                    F.col("_o.category").alias("open_category"), F.col("_o.inn").alias("open_inn"), "max_end"))


def detect_changes(matched: DataFrame, history: DataFrame, release_date) -> DataFrame:
    """Change rows of one release: 'added', 'changed' or 'removed', at most one per client."""
    r = F.to_date(F.lit(str(release_date)))
    m = matched.select("institution_id", "inn", "category", "included_on", "source_file",
                       F.lit(True).alias("in_m"))
    o = open_rows(history)
    j = m.join(o, "institution_id", "full_outer")
    has_open = F.col("open_start").isNotNull() | F.col("open_category").isNotNull()
    in_m = F.coalesce(F.col("in_m"), F.lit(False))
    differs = ~(F.col("open_category").eqNullSafe(F.col("category"))
                & trim_spaces(F.col("open_inn")).eqNullSafe(F.col("inn")))
    kind = (F.when(in_m & ~has_open, "added")
            .when(in_m & has_open & differs, "changed")
            .when(~in_m & has_open, "removed"))
    added_start = F.greatest(F.coalesce(F.col("included_on"), r), F.col("max_end"))
    out = j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
    return out.select(
        "institution_id", "change_type",
        F.when(F.col("change_type") == "removed", trim_spaces(F.col("open_inn"))).otherwise(F.col("inn")).alias("inn"),
        F.when(F.col("change_type") == "removed", F.col("open_category")).otherwise(F.col("category"))
        .cast("int").alias("category"),
        F.when(F.col("change_type") == "added", added_start)
        .when(F.col("change_type") == "changed", r)
        .otherwise(F.col("open_start")).alias("date_start"),
        F.when(F.col("change_type") == "removed", r).cast("date").alias("date_end"),
        F.when(F.col("change_type") != "removed", F.col("source_file")).alias("source_file"),
    )


def opened_rows(changes: DataFrame) -> DataFrame:
    """Intervals the changes open."""
    return (changes.filter(F.col("change_type").isin("added", "changed"))
            .select("institution_id", "inn", "category", "date_start", F.lit(None).cast("date").alias("date_end")))


def closed_clients(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_type").isin("removed", "changed")).select("institution_id").distinct()


def apply_changes(history: DataFrame, changes: DataFrame, release_date) -> DataFrame:
    """History after a release: open rows of removed or changed clients end at the release
    date; added and changed clients get a new open row."""
    r = F.to_date(F.lit(str(release_date)))
    closing = closed_clients(changes).withColumn("_close", F.lit(True))
    h = history.join(closing, "institution_id", "left")
    closed = h.select("institution_id", "inn", "category", "date_start",
                      F.when(F.col("date_end").isNull() & F.col("_close").isNotNull(), r)
                      .otherwise(F.col("date_end")).alias("date_end"))
    return closed.unionByName(opened_rows(changes))


def history_as_of(history: DataFrame, as_of) -> DataFrame:
    """Per client, the interval valid on `as_of` with the latest date_start, then the higher
    category, and how many distinct valid rows there are."""
    d = F.to_date(F.lit(str(as_of))) if not isinstance(as_of, Column) else as_of
    valid = history.distinct().filter((F.col("date_start") <= d) & (F.col("date_end").isNull() | (F.col("date_end") > d)))
    return (valid.groupBy("institution_id")
            .agg(F.max(F.struct("date_start", "category", "inn")).alias("_b"), F.count(F.lit(1)).alias("n_valid"))
            .select("institution_id", F.col("_b.inn").alias("inn"), F.col("_b.category").alias("category"), "n_valid"))


def history_integrity(history: DataFrame) -> DataFrame:
    """Per client: repeated rows, open rows, inverted intervals, overlapping pairs and INN
    variants; only inconsistent clients are returned.

    Overlapping pairs are counted without forming pairs: with n non-inverted intervals, the
    pairs that do not intersect are those where one ends at or before the other starts, so
    overlaps = n(n-1)/2 - sum over intervals of (earlier-ending intervals). That count comes
    from one ordered pass over start and end events per client.
    """
    counts = history.groupBy("institution_id").agg(F.count(F.lit(1)).alias("n_rows"))
    d = history.distinct()
    inverted = F.col("date_end").isNotNull() & (F.col("date_end") <= F.col("date_start"))
    per = (d.groupBy("institution_id")
           .agg(F.count(F.lit(1)).alias("n_distinct"),
                F.count_if(F.col("date_end").isNull()).alias("n_open"),
                F.count_if(inverted).alias("n_inverted"),
                F.count_if(~inverted).alias("n_proper"),
                F.count_distinct(trimmed_inn(F.col("inn"))).alias("inn_variants")))
    proper = d.filter(~inverted)
    # Events: an end sorts before a start at the same date (touching intervals do not overlap).
    ends = proper.filter(F.col("date_end").isNotNull()).select("institution_id", F.col("date_end").alias("t"),
                                                               F.lit(0).alias("is_start"))
    starts = proper.select("institution_id", F.col("date_start").alias("t"), F.lit(1).alias("is_start"))
    # Events sort by (date, end-before-start); the running count of ends is a sliced prefix
    # sum, so a client with very many rows is still spread over several tasks.
    ev = (ends.unionByName(starts)
          .withColumn("_ord", F.struct(F.col("t"), F.col("is_start")))
          .withColumn("_is_end", 1 - F.col("is_start")))
    summed = running_sum(ev, ["institution_id"], "_ord", "_is_end", "_ended")
    ended_before = (summed.filter(F.col("is_start") == 1)
                    .groupBy("institution_id").agg(F.sum("_ended").alias("_disjoint")))
    out = (per.join(counts, "institution_id").join(ended_before, "institution_id", "left")
           .withColumn("n_duplicate_rows", F.col("n_rows") - F.col("n_distinct"))
           .withColumn("n_overlaps", (F.col("n_proper") * (F.col("n_proper") - 1) / 2).cast("bigint")
                       - F.coalesce(F.col("_disjoint"), F.lit(0)).cast("bigint")))
    bad = ((F.col("n_duplicate_rows") > 0) | (F.col("n_open") > 1) | (F.col("n_overlaps") > 0)
           | (F.col("n_inverted") > 0) | (F.col("inn_variants") > 1))
    return out.filter(bad).select("institution_id", "n_rows", "n_duplicate_rows", "n_open", "n_inverted",
                                  "n_overlaps", "inn_variants")


def shared_inns(institutions: DataFrame) -> DataFrame:
    """Trimmed INNs held by two or more clients, with the sorted list of their ids."""
    k = client_keys(institutions)
    return (k.groupBy("inn").agg(F.count(F.lit(1)).alias("n_clients"),
                                 F.array_sort(F.collect_list("institution_id")).alias("institution_ids"))
            .filter(F.col("n_clients") >= 2))


def inn_quality(institutions: DataFrame, register_inns: DataFrame) -> DataFrame:
    """State of each client's INN. `register_inns` is a one-column frame (inn) of every INN
    in the register over all releases."""
    raw = F.col("inn")
    t = trim_spaces(raw)
    holders = client_keys(institutions).groupBy("inn").agg(F.count(F.lit(1)).alias("_holders"))
    known = register_inns.select(F.col("inn").alias("_t")).distinct().withColumn("_known", F.lit(True))
    base = institutions.select("institution_id", "inn", t.alias("_t"))
    j = (base.join(holders.withColumnRenamed("inn", "_t"), "_t", "left").join(known, "_t", "left"))
    state = (F.when(raw.isNull(), "null").when(t == "", "empty").when(raw != t, "padded")
             .when(F.col("_holders") > 1, "shared")
             .when(~is_well_formed(F.col("_t")), "bad_form")
             .when(F.col("_known").isNull(), "unknown").otherwise("ok"))
    return j.select("institution_id", state.alias("inn_state"))


def register_inns(snapshot: DataFrame) -> DataFrame:
    return (snapshot.select(F.explode(F.array("inn_ip", "inn_ul")).alias("inn"))
            .filter(F.coalesce(F.col("inn"), F.lit("")) != "").distinct())


def lookup_by_inn(snapshot: DataFrame, institutions: DataFrame) -> DataFrame:
    """Every register row naming a client's INN, once per matching column."""
    keys = client_keys(institutions).select("inn").distinct()
    occ = snapshot.withColumn("inn", F.explode(F.array("inn_ip", "inn_ul"))).filter(F.col("inn") != "")
    return join_spread(occ, keys, ["inn"], ["release_date", "source_file", "included_raw"]).select("inn", "release_date", "inn_ip", "inn_ul", "included_raw", "category",
                                        "source_file")


def enrich_clients(accepted_records: DataFrame, institutions: DataFrame) -> DataFrame:
    """What the latest release says about each client's INN: the record with the greatest
    (release_date, source_file, position) among those naming it."""
    rec = accepted_records.select("release_date", "source_file", "position", "org_name", "region_code",
                                  "category_raw", "inn_ip", "inn_ul")
    ip = rec.filter(F.col("inn_ip").isNotNull() & (F.col("inn_ip") != "")).withColumn("inn", F.col("inn_ip")) \
        .withColumn("reg_kind", F.lit("ip"))
    org = rec.filter(F.col("inn_ul").isNotNull() & (F.col("inn_ul") != "")).withColumn("inn", F.col("inn_ul")) \
        .withColumn("reg_kind", F.lit("org"))
    occ = ip.unionByName(org)
    best = F.max(F.struct("release_date", "source_file", "position",
                          # at equal position the 'ip' match wins, as an INN matched on inn_ip is 'ip'
                          (F.col("reg_kind") == "ip").alias("_is_ip"),
                          "reg_kind", "org_name", "region_code", "category_raw"))
    per_inn = occ.groupBy("inn").agg(best.alias("_b"))
    clients = institutions.select("institution_id", "name", trimmed_inn(F.col("inn")).alias("inn")).filter(
        F.col("inn").isNotNull())
    j = join_spread(clients, per_inn, ["inn"], ["institution_id"])
    org_name = F.when(F.col("_b.reg_kind") == "org", F.col("_b.org_name"))
    return j.select("institution_id", F.col("_b.release_date").alias("latest_release"),
                    F.col("_b.reg_kind").alias("reg_kind"), org_name.alias("org_name"),
                    F.col("_b.region_code").alias("region_code"),
                    F.trim(F.col("_b.category_raw")).try_cast("int").alias("category"),
                    F.when(org_name.isNotNull(),
                           F.upper(trim_spaces(org_name)) == F.upper(trim_spaces(F.col("name")))).alias("name_matches"))


def client_register_status(matches: DataFrame, institutions: DataFrame, release_dates: list) -> DataFrame:
    """Every client x every release (the release list is short), with the matched category."""
    grid = institutions.select("institution_id").withColumn(
        "release_date", F.explode(F.array(*[F.lit(d) for d in release_dates])))
    m = matches.select("institution_id", "release_date", "category", F.lit(True).alias("in_register"))
    return (grid.join(m, ["institution_id", "release_date"], "left")
            .select("institution_id", "release_date", F.coalesce("in_register", F.lit(False)).alias("in_register"),
                    "category"))


def audit_history(matched: DataFrame, institutions: DataFrame, history: DataFrame) -> DataFrame:
    """Where the dated history contradicts register rows that were matched to clients (release_date,
    institution_id, category, source_file): another category, or no row for a client opened by then."""
    on = ["release_date", "institution_id"]
    day = F.col("release_date")
    stored = (matched.select(*on).join(history.select(*HISTORY_COLUMNS), "institution_id")
              .filter((F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") > day)))
              .groupBy(*on).agg(F.max(F.struct("date_start", "category", "inn")).alias("stored")))
    rows = matched.join(stored, on, "left").join(institutions.select("institution_id", "opened_on"), "institution_id")
    differs = F.col("stored").isNotNull() & ~F.col("stored.category").eqNullSafe(F.col("category"))
    missing = F.col("stored").isNull() & (F.col("opened_on") <= day)
    return rows.withColumn("finding", F.when(differs, "category_differs").when(missing, "not_in_history")).filter("finding IS NOT NULL").select(
        *on, "inn", "finding", F.col("category").cast("int").alias("register_category"),
        F.col("stored.category").cast("int").alias("history_category"), "source_file")


def mistyped_inns(numbers: DataFrame, registered: DataFrame) -> DataFrame:
    """numbers(source, inn), registered(inn) -> registered numbers one typing slip away from each number
    that isn't registered itself.

    Two numbers that differ by one character agree once it is left out, so equal remainders are
    joined; no number is compared with all others.
    """
    def without_one(inn: str) -> Column:
        return F.explode(F.expr(f"transform(sequence(1, length({inn})), i -> struct(i AS at, "
                                f"concat(substring({inn}, 1, i - 1), substring({inn}, i + 1)) AS rest))")).alias("cut")

    unknown = numbers.distinct().join(registered, "inn", "left_anti")
    known = registered.select(F.col("inn").alias("candidate"))
    cuts = known.select("candidate", without_one("candidate")).select("candidate", "cut.*")
    own = unknown.select("source", "inn", without_one("inn")).select("source", "inn", "cut.*")
    swaps = unknown.select("source", "inn", F.explode(F.expr(
        "transform(sequence(1, greatest(length(inn) - 1, 1)), i -> concat(substring(inn, 1, i - 1), substring(inn, i + 1, 1), substring(inn, i, 1), substring(inn, i + 2)))")).alias("candidate"))
    found = [
        ("missing", unknown.join(cuts.withColumnRenamed("rest", "inn"), "inn")),
        ("extra", own.withColumnRenamed("rest", "candidate").join(known, "candidate")),
        ("wrong", own.join(cuts, ["rest", "at"])),
        ("swapped", swaps.join(known, "candidate")),
    ]
    pairs = [rows.select("source", "inn", "candidate", F.lit(slip).alias("slip")) for slip, rows in found]
    pairs = pairs[0].union(pairs[1]).union(pairs[2]).union(pairs[3]).distinct()
    return join_spread(pairs, pairs.groupBy("source", "inn").agg(F.count("*").alias("n_candidates")), ["source", "inn"], ["candidate"])


def _name_key(name: Column) -> Column:
    """A name as compared: upper case, Ё as Е, only letters and digits; NULL when nothing is left."""
    key = F.regexp_replace(F.translate(F.upper(name), "Ё", "Е"), r"[^\p{L}\p{Nd}]", "")
    return F.when(key != "", key)


def suggest_inns(institutions: DataFrame, accepted_records: DataFrame) -> DataFrame:
    """For clients without an INN that the register knows: the INNs of businesses with the same
    name, the latest release that names them so, and how many there are for the client."""
    business = lambda inn, name: F.struct(F.col(inn).alias("inn"), _name_key(F.col(name)).alias("name"))
    named = (accepted_records.select("release_date", F.explode(F.array(
        business("inn_ip", "ip_name"), business("inn_ul", "org_name"))).alias("b"))
        .filter("b.inn <> ''").groupBy("b.inn", "b.name").agg(F.max("release_date").alias("last_release")))
    clients = institutions.select("institution_id", trimmed_inn(F.col("inn")).alias("inn"), _name_key(F.col("name")).alias("name"))
    unknown = clients.join(named.select("inn").distinct(), "inn", "left_anti").select("institution_id", "name")
    found = unknown.join(named, "name").select("institution_id", "inn", "last_release")
    # Counted apart, so that no client's candidates have to meet in one task.
    n = found.groupBy("institution_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    return found.join(n, "institution_id")
