"""The state of an upserted table, derived from its log of drops in one pass.

A fact table is built by upserting drop after drop (see ``upsert``). Its state
after drop D is a pure function of the drops up to D, so reports and audits can
derive it straight from the landed drops instead of replaying loads one by one:

* rows with a null key column never match, so every drop inserts them again:
  all of them are kept;
* for a non-null key first seen in drop F and last seen in drop L:
  - if L = F, every row of F with that key is kept (a first load inserts them
    all, even when several share the key);
  - otherwise drop L holds exactly one row for the key and it has replaced each
    of the rows F inserted, so it appears as often as the key did in F;
* if a drop after F holds two or more different rows for the key, that load is
  ambiguous (they match one stored row) and the derivation fails, as the load
  itself would; exact copies of a row match as one.

Plan shape: drops after the first name few races, so only the rows of those are
looked at by key. Rows of other races are kept as they are. Both are shuffled by
the leading key columns that the caller names (race and driver, say), where copies
must be combined; any later window over those columns works within that
partitioning. The ambiguity check also reads only the races that later drops name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = "file_date"


def replay_upserts(
    log: DataFrame,
    keys: Sequence[str],
    version: str = VERSION,
    upto: str | None = None,
    distinct: bool = False,
    cluster: Sequence[str] = (),
) -> DataFrame:
    """Rows of the table after upserting each version of ``log`` in order.

    ``log`` holds the source rows of every load, tagged by ``version``; rows of
    one version are what that load upserted. Versions up to ``upto`` count.
    With ``distinct`` each distinct row is returned once, which saves the
    replication and a later de-duplication for reports that count repeats once.
    ``cluster`` names key columns to shuffle by, with many values and no hot one;
    without it, copies are combined before the shuffle. The values of the first
    one that later versions hold are broadcast.
    """
    keys = list(keys)
    if upto is not None:
        log = log.where(F.col(version) <= F.lit(upto))
    cols = log.columns
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()

    v = F.col(version)
    whole, keyed_log = log.where(~has_key), log.where(has_key)
    if cluster:
        later = keyed_log.where(v > keyed_log.select(F.min(version)).scalar())
        named = F.broadcast(later.select(cluster[0]).distinct())
        whole = whole.unionByName(keyed_log.where(v.isNotNull()).join(named, cluster[0], "left_anti"))
        keyed_log = keyed_log.join(named, cluster[0], "left_semi").select(*cols)
    check = unambiguous(keyed_log, keys, version)
    if cluster:
        keyed_log = keyed_log.repartition(*cluster)
        whole = whole.repartition(*cluster) if distinct else whole
    copies = keyed_log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = Window.partitionBy(*keys)
    staged = copies.withColumn("_first", F.min(v).over(by_key)).withColumn("_last", F.max(v).over(by_key))
    staged = staged.withColumn("_n_first", F.sum(F.when(v == F.col("_first"), F.col("_copies"))).over(by_key))
    kept = staged.where(v == F.col("_last"))
    if distinct:
        # Keyed rows left the copy count distinct already; the others have no key or another race.
        return require(kept.select(*cols).unionByName(whole.distinct()), check)
    times = F.when(F.col("_last") == F.col("_first"), F.col("_copies")).otherwise(F.col("_n_first"))
    keyed = kept.select(*cols, F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("_copy")).drop("_copy")
    return require(keyed.unionByName(whole), check)


def unambiguous(log: DataFrame, keys: Sequence[str], version: str = VERSION) -> DataFrame:
    """A one-row check that fails if a non-first version of a key holds
    different rows (an upsert of that version would be ambiguous).

    The first version of all cannot be ambiguous, so only rows of later ones are
    compared, by a hash of their other columns. Keys that differ there are then
    looked up in earlier versions.
    """
    keys, v = list(keys), F.col(version)
    rest = [F.col(c) for c in log.columns if c not in (*keys, version)]
    row = F.xxhash64(*rest, *[c.isNull() for c in rest]) if rest else F.lit(0)
    later = log.where(v > log.select(F.min(version)).scalar())
    differing = later.groupBy(*keys, version).agg((F.min(row) != F.max(row)).alias("_differ")).where("_differ")
    several = differing.groupBy(*keys).agg(F.max(version).alias("_multi"))
    message = F.concat(
        F.lit("ambiguous upsert: a later load holds different rows for key "),
        F.to_json(F.struct(*[F.col(k) for k in keys])),
        F.lit(" in "),
        F.col("_multi"),
    )
    known = log.select(*keys, version).join(several, keys).where(v < F.col("_multi"))
    return known.agg(F.coalesce(F.max(F.raise_error(message).cast("int")), F.lit(1)).alias("_ok"))


def require(result: DataFrame, check: DataFrame) -> DataFrame:
    """``result``, evaluated only together with its one-row ``check``.

    The check is a scalar subquery in a filter: Spark runs it once before
    the query, and no filter or projection of the result can skip it, so a
    query over a state that is undefined always fails, not only when it
    touches the offending rows.
    """
    return result.where(check.select("_ok").scalar() == F.lit(1))
