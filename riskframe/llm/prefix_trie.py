"""Find the beginnings that conversations share, as a tree of turns.

Each distinct sequence of first turns is a node.  Conversations are cut into
rows of a few turn columns, and ROLLUP over these columns aggregates all
beginnings within a row at once.  A long conversation goes on in further rows,
each keyed by the node at which the row before it ended.

A node is named by the smallest conversation in it.  That conversation names an
unbroken run of nodes down to its own end, so a table of where each run starts
turns all figures of whole subtrees into plain sums over conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import stored

#: Turns in a row.
COLUMNS = 4
#: Conversation ids of one node that are joined to a text at once are at most so far apart.
ID_SPAN = 1 << 18
NO_ENDS = hashlib.sha256().hexdigest()


def number_of(text: Column) -> Column:
    """A text's MD5 digest, shortened to a 96-bit number, so that such numbers can be added."""
    digest = F.md5(text)
    half = lambda first: F.conv(F.substring(digest, first, 12), 16, 10).cast("decimal(15,0)")
    return (half(1) * F.lit(1 << 48).cast("decimal(15,0)") + half(13)).cast("decimal(38,0)")


def turn_rows(turns: DataFrame, conversations: DataFrame | None, columns: int) -> DataFrame:
    """Rows of `columns` turns: `conv_id, block, prior, end, n, rest, turn_1, ...`.

    `prior` names the node before the row and `end` the one after it, `n` counts the conversation's turns, and `rest` the
    characters from this row on.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    said = F.struct(digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    found = turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"))
    if conversations is not None:
        order, kind = found.schema["turn"].dataType, found.schema["said"].dataType
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        found = found.union(ids.select("conv_id", F.lit(None).cast(order), F.lit(None).cast(kind)))

    # A row without a turn only says that the conversation exists, and takes no place.
    in_order = Window.partitionBy("conv_id").orderBy(F.col("said").isNotNull(), F.col("turn").asc_nulls_first(), "said")
    in_order = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.count("said").over(in_order) - 1
    placed = found.withColumn("place", F.greatest(place, F.lit(0)))
    slots = [F.max(F.when(F.col("place") % columns == at, F.col("said"))).alias(f"turn_{at + 1}") for at in range(columns)]
    block = F.floor(F.col("place") / columns).alias("block")
    rows = placed.groupBy("conv_id", block).agg(F.count("said").alias("size"), F.sum("said.chars").alias("chars"), *slots)

    step = F.when(F.col("size") > 0, path_number(columns)).otherwise(F.lit(0))
    rows = rows.withColumns({"chars": F.coalesce("chars", F.lit(0)), "step": step.cast("decimal(38,0)")})
    whole = Window.partitionBy("conv_id").orderBy("block")
    onward = whole.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return rows.withColumns(
        {
            "end": F.sum("step").over(whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(38,0)"),
            "rest": F.sum("chars").over(onward),
            "n": F.col("block") * columns + F.sum("size").over(onward),
        }
    ).select(
        "conv_id",
        "block",
        (F.col("end") - F.col("step")).cast("decimal(38,0)").alias("prior"),
        "end",
        "n",
        "rest",
        *(f"turn_{at + 1}" for at in range(columns)),
    )


def path_number(size: int) -> Column:
    """The number of a row's first `size` turns; added to the row's `prior` it names a node."""
    return number_of(F.concat_ws(",", F.col("block").cast("string"), *(f"turn_{at + 1}.digest" for at in range(size))))


def rolled_up(rows: DataFrame, columns: int, measures: str) -> DataFrame:
    """Aggregate `measures` over all beginnings at once: `block, prior, level, depth, before, turn_1, ...`.

    `level` is a beginning's length within its row, `depth` its whole length, and `before` counts the characters of its
    turns within the row but the last.
    """
    turns = [f"turn_{at + 1}" for at in range(columns)]
    found = rows.sparkSession.sql(
        f"SELECT block, prior, {', '.join(turns)}, {columns} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{rows}} GROUP BY block, prior, ROLLUP ({', '.join(turns)})",
        rows=rows,
    )
    # Level 0 is the root, or a node that the row before this one has, and shorter conversations fill the deeper levels
    # with nulls.
    is_node = (F.col("level") == 0) & (F.col("block") == 0)
    before = F.lit(0)
    for at, turn in enumerate(turns, 1):
        is_node |= (F.col("level") == at) & F.col(turn).isNotNull()
        before += F.when(F.col("level") > at, F.col(f"{turn}.chars")).otherwise(0)
    depth = F.col("block") * columns + F.col("level")
    return found.where(is_node).withColumns({"depth": depth, "before": before})


def run_starts(rows: DataFrame, columns: int) -> DataFrame:
    """Where each conversation's run of nodes starts: `conv_id, start, parent, own, leaf`.

    `parent` names the node above the run, `own` counts the characters of the run's turns, and `leaf` says whether no
    conversation goes on where it ends.
    """
    nodes = rolled_up(rows, columns, "min(struct(conv_id, rest)) AS first, max(n) AS longest")
    above = below = F.lit(0).cast("decimal(38,0)")
    for at in range(1, columns + 1):
        below = F.when(F.col("level") == at, path_number(at)).otherwise(below)
        above = F.when(F.col("level") == at + 1, path_number(at)).otherwise(above)
    nodes = nodes.select(
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        (F.col("prior") + below).cast("decimal(38,0)").alias("node"),
        (F.col("prior") + above).cast("decimal(38,0)").alias("above"),
        (F.col("first.rest") - F.col("before")).alias("own"),
        (F.col("longest") == F.col("depth")).alias("leaf"),
    )
    nodes = stored(nodes, "nodes")
    top = F.min(F.struct("depth", "above", "own")).alias("top")
    runs = nodes.groupBy("conv_id").agg(top, F.max("leaf").alias("leaf")).select("conv_id", "top.*", "leaf")
    names = nodes.select(F.col("node").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    return runs.join(names, ["above", "depth"], "left").select("conv_id", F.col("depth").alias("start"), "parent", "own", "leaf")


def ends_digests(rows: DataFrame, columns: int) -> DataFrame:
    """Digest of the ids that end at a node, for the smallest of them: `conv_id, ends_sha256`.

    A node's ids are joined in pieces of bounded length.  Where there are several, they are hashed one after another.
    """
    last = rows.where(F.col("n") <= (F.col("block") + 1) * columns)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda at: at.cast("string")), ",")
    pieces = last.groupBy("end", F.floor(F.col("conv_id") / ID_SPAN).alias("piece"))
    pieces = pieces.agg(F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    ends = pieces.groupBy("end").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("pieces"), F.min(F.sha2("ids", 256)).alias("ends_sha256")
    )
    ends = stored(ends, "ends")
    single, several = ends.where("pieces = 1").select("conv_id", "ends_sha256"), ends.where("pieces > 1")
    if several.isEmpty():
        return single
    parts = pieces.join(several.select("end"), "end").select(F.col("end").cast("string").alias("end"), "piece", "conv_id", "ids")
    parts = parts.repartition("end").sortWithinPartitions("end", "piece").drop("piece")
    kind = parts.schema["conv_id"].dataType.simpleString()
    return single.union(parts.mapInArrow(hash_in_order, f"conv_id {kind}, ends_sha256 string"))


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined `ids` of each `end`, whose rows follow each other, under the first `conv_id`."""
    end = first = digest = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["end"] == end:
                digest.update(b",")
            else:
                if digest:
                    done.append((first, digest.hexdigest()))
                end, first, digest = row["end"], row["conv_id"], hashlib.sha256()
            digest.update(row["ids"].encode())
        yield hashed(done, batch)
    if digest:
        yield hashed([(first, digest.hexdigest())], batch)


def hashed(rows: list[tuple[int, str]], like: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.array([conv_id for conv_id, _ in rows], like.schema.field("conv_id").type)
    return pa.RecordBatch.from_arrays([ids, pa.array([digest for _, digest in rows], pa.string())], ["conv_id", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, columns: int = COLUMNS) -> DataFrame:
    """Return one row for each distinct beginning of the conversations, the empty one included.

    `turns` has `conv_id` (a whole number), `turn`, `role` and `text`.  Turns are ordered by `turn`, null first, equal ones
    by their content; repeated rows are turns of their own.  A null role or text counts as an empty one, and a row without
    `conv_id` is left out.  `conversations` may name further ids in `conv_id`, of conversations without turns.  Without
    any conversation there are no rows.

    conv_id          smallest conversation that begins so
    depth            number of turns
    parent_conv_id   `conv_id` of the beginning that is one turn shorter; null for the empty one
    n_convs          conversations that begin so
    n_children       beginnings that are one turn longer
    n_leaves         beginnings in the subtree, this one included, that none goes on from
    saved_chars      characters that need not be read again if each beginning in the subtree is read once
    ends_sha256      SHA-256 digest of the ids of conversations that end here, in rising order, joined by commas
    turn_digest      MD5 digest of the last turn; null for the empty beginning
    """
    rows = stored(turn_rows(turns, conversations, columns), "turns")
    known = rows.join(run_starts(rows, columns), "conv_id", "left").join(ends_digests(rows, columns), "conv_id", "left")
    starts = [f"count_if(start = block * {columns} + {level + 1}) AS starts_{level}" for level in range(columns + 1)]
    nodes = rolled_up(
        known,
        columns,
        "count(*) AS n_convs, min(struct(conv_id, n, start, parent, own, rest)) AS first, sum(rest) AS rest, "
        "sum(coalesce(own, 0)) AS own, count_if(leaf) AS n_leaves, "
        f"min(struct(n, ends_sha256 IS NULL AS hidden, ends_sha256)) AS shortest, {', '.join(starts)}",
    )
    # The naming conversation's own run may start above this node, so only its part from here on counts.
    read_once = F.col("own") - F.col("first.own") + F.col("first.rest") - F.col("before")
    goes_on = (F.col("first.n") > F.col("depth")).cast("long")
    others = F.element_at(F.array(*(f"starts_{level}" for level in range(columns + 1))), F.col("level") + 1)
    last = F.element_at(F.array(F.lit(None).cast("string"), *(f"turn_{at + 1}.digest" for at in range(columns))), F.col("level") + 1)
    return nodes.select(
        F.col("first.conv_id").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("first.start") == F.col("depth"), F.col("first.parent")).otherwise(F.col("first.conv_id")).alias("parent_conv_id"),
        "n_convs",
        (others + goes_on).alias("n_children"),
        "n_leaves",
        (F.col("rest") - F.col("n_convs") * F.col("before") - read_once).alias("saved_chars"),
        F.when(F.col("shortest.n") == F.col("depth"), F.col("shortest.ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"),
        last.alias("turn_digest"),
    )
