"""Put documents into equally large shards, linked ones together, by balanced label propagation.

Documents with the same link key are linked. They start in shards dealt by a hash, and each key's
documents vote for the shard that holds most of them. Keys move there as a whole, as far as the
shard's quota has room: first the largest ones, which are few, then the others by ascending size.
Keys that found no room ask for another shard, in proportion to the room left, until none fits.

At the end all other documents fill the shards up, so that row counts differ by one at most. Places
are counted per range of hashes first and within a range after, so no task ever orders a whole shard.

Defined cases: null and empty texts are equal texts. Rows that repeat a document are linked like
other equal texts. A key with more documents than any shard has room for is spread over as few
shards as the filling allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from barstack.llm import tables

#: Ranges of hashes within which places are counted in full.
RANGES = 1024
#: Most keys without a shard that are placed one by one.
FEW = 10_000


def _numbered(rows: DataFrame, group: str, label: str) -> DataFrame:
    """Add ``at``: the place, from 0, of each row in its ``group``, by ``range``, then ``doc_id`` and ``key``."""
    rows = tables.written(rows, label)
    counts = rows.groupBy(group, "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(group, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy("doc_id", "key")) - 1
    return rows.withColumn("inside", inside).join(before, [group, "range"]).withColumn("at", F.col("before") + F.col("inside")).drop("before", "inside")


def _packed(keys: list[Row], room: list[int]) -> list[tuple[int, int]]:
    """A shard for each of a few keys that fits, largest first; takes their documents off ``room``."""
    found = []
    for r in sorted(keys, key=lambda r: (-r.linked, r.key)):
        shard = r.wanted if room[r.wanted] >= r.linked else max(range(len(room)), key=room.__getitem__)
        if room[shard] >= r.linked:
            room[shard] -= r.linked
            found.append((r.key, shard))
    return found


def propagate(keys: DataFrame, quotas: list[int]) -> DataFrame:
    """``key`` and ``shard`` of each key that fits as a whole; ``keys`` has ``key``, ``linked`` documents and ``wanted`` shard."""
    room, most = list(quotas), max(quotas)
    large = F.col("linked") * RANGES > most
    local = _packed(keys.where(large & (F.col("linked") <= most)).collect(), room)
    left, placed = keys.where(~large), []
    while left.count() > FEW and max(room) > 0:
        ranged = left.withColumn("range", F.floor(F.log2("linked")) * RANGES + F.pmod(F.xxhash64("key"), F.lit(RANGES)))
        sums = ranged.groupBy("wanted", "range").agg(F.sum("linked").alias("n"))
        earlier = Window.partitionBy("wanted").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.select("wanted", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        inside = F.sum("linked").over(Window.partitionBy("wanted", "range").orderBy("linked", "key").rowsBetween(Window.unboundedPreceding, 0))
        ends = ranged.withColumn("inside", inside).join(before, ["wanted", "range"])
        fits = F.col("before") + F.col("inside") <= F.element_at(F.array(*map(F.lit, room)), F.col("wanted") + 1)
        asked = tables.written(ends.select("key", "linked", "wanted", fits.alias("fits")), "shard-wishes")
        admitted = asked.where("fits")
        taken = {r.wanted: r.n for r in admitted.groupBy("wanted").agg(F.sum("linked").alias("n")).collect()}
        placed.append(admitted.select("key", F.col("wanted").alias("shard")))
        room = [r - taken.get(s, 0) for s, r in enumerate(room)]
        if not taken and len(placed) > 1:
            break
        ends_of_room = [sum(room[: s + 1]) for s in range(len(room))]
        at = F.pmod(F.xxhash64("key", F.lit(len(placed))), F.lit(max(1, sum(room))))
        left = asked.where("not fits").select("key", "linked", F.size(F.filter(F.array(*map(F.lit, ends_of_room[:-1])), lambda e: e <= at)).alias("wanted"))
    local += _packed(left.orderBy("linked").limit(FEW).collect(), room)
    found = keys.sparkSession.createDataFrame(local, keys.select("key", F.col("wanted").alias("shard")).schema)
    for part in placed:
        found = found.union(part)
    return found


def assign(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps) to rows of ``doc_id`` and ``key``; a written table."""
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(shards)).cast("int")
    cells = docs.groupBy("key", start.alias("start")).agg(F.count("*").alias("n"))
    votes = cells.groupBy("key").agg(F.sum("n").alias("linked"), F.max_by("start", F.struct("n", F.xxhash64("key", "start"))).alias("wanted"))
    keys = tables.written(votes.where("linked > 1"), "shard-keys-linked")
    moved = tables.written(propagate(keys, quotas), "shard-moves")

    spread = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(RANGES))
    joined = tables.written(docs.join(keys.select("key", "linked"), "key", "left").join(moved, "key", "left"), "shard-wanted")
    stay = tables.written(_numbered(joined.where("shard is not null").withColumn("range", spread), "shard", "shard-linked"), "shard-places")
    held = {r.shard: r.n for r in stay.groupBy("shard").agg(F.count("*").alias("n")).collect()}

    columns = [*docs.columns]
    # Documents of a key that fits nowhere lie next to each other behind the single ones.
    behind = F.when(F.col("linked").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64("key"), F.lit(1 << 40)))
    rest = joined.where("shard is null").select(*columns, (behind * RANGES + spread).alias("range"), F.lit(0).alias("pool"))
    free = _numbered(rest, "pool", "shard-rest")
    ends, end = [], 0
    for s in range(shards):
        end += quotas[s] - held.get(s, 0)
        ends.append(end)
    into = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e <= F.col("at"))).cast("int")
    first = [quotas[s] - e for s, e in enumerate(ends)]
    filled = free.withColumn("shard", into).withColumn("slot", F.col("at") + F.element_at(F.array(*map(F.lit, first)), F.col("shard") + 1))
    return stay.select(*columns, "shard", F.col("at").alias("slot")).union(filled.select(*columns, "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 15 and a slot for every document, with equal texts together and equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    placed = assign(tables.written(docs, "shard-keys"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
