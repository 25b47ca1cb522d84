"""Repair of damaged conversations by generalised LR parsing.

A sound conversation is an optional system turn and then exchanges of a user and an
assistant turn.  Every turn is kept, given another role or deleted, and empty turns may be
inserted; each action has a cost.  The parser follows all actions at once: its stacks share
their lower parts, and stacks with equal tops, which accept the same rest, are merged into
the one of least (cost, audit), the audit being the actions' initials.  What is left at the
end is the cheapest repair, and of equally cheap ones the first in alphabetical order.

A long conversation is parsed in blocks, each from every top that it could be entered with;
the blocks' results are then chained.  Only one letter per turn is ever gathered for a
conversation, as its audit is one value of the result.

Defined results: turns come in order of ``turn`` (null first), then role and text; null roles
and texts are empty; turns without ``conv_id`` form one conversation; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.storage import saved

# chat → | exchanges | system exchanges;  exchanges → exchange | exchanges exchange;  exchange → user assistant
SHIFT = {
    ("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user",
    ("exchanges", "u"): "user", ("user", "a"): "assistant",
}
#: Tops that end a rule: how many symbols it takes from the stack and what they form.
REDUCE = {"assistant": (2, "exchange"), "exchange": (1, "exchanges"), "further": (2, "exchanges")}
GOTO = {
    ("start", "exchange"): "exchange", ("system", "exchange"): "exchange", ("exchanges", "exchange"): "further",
    ("start", "exchanges"): "exchanges", ("system", "exchanges"): "exchanges",
}
#: The smallest stack of every top that a block can be entered with, and the tops that may end a conversation.
START = ("start", None)
ENTRIES = {"start": START, "system": ("system", START), "user": ("user", START), "exchanges": ("exchanges", START)}
COMPLETE = ("start", "exchanges")

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
#: Turns per block: places share all but their last 12 bits.
BLOCK_BITS = 12

_WHITE = r"\x20\x09-\x0D"


@functools.cache
def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, with every finished rule reduced; None if none may come."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        length, symbol = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def _offer(tops: dict, cost: int, audit: str, stack: tuple | None) -> bool:
    """Merges a stack into those with its top; whether it is the better one."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def _with_inserts(tops: dict) -> dict:
    open_ = list(tops.values())
    while open_:
        cost, audit, stack = open_.pop()
        for role in "ua":
            into = shifted(stack, role)
            if _offer(tops, cost + INSERT, audit + "I", into):
                open_.append(tops[into[0]])
    return tops


def parse(turns: list[tuple[str, str]], entry: str = "start") -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) to every top after ``turns``, (role initial, fault) each."""
    tops = _with_inserts({entry: (0, "", ENTRIES[entry])})
    for initial, fault in turns:
        following: dict = {}
        for cost, audit, stack in tops.values():
            _offer(following, cost + DELETE, audit + "D", stack)
            if fault in (BLANK, DUPLICATE):
                continue
            extra = cost + (KEEP_TRUNCATED if fault == TRUNCATED else 0)
            _offer(following, extra, audit + "K", shifted(stack, initial))
            for role in "ua":
                _offer(following, extra + REROLE, audit + "R", shifted(stack, role))
        tops = _with_inserts(following)
    return {top: (cost, audit) for top, (cost, audit, _) in tops.items()}


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its ``place`` in the whole table and its first fault, written once."""
    text = F.coalesce("text", F.lit(""))
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(sorted_.withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    filled = placed.filter(F.col("text").rlike(f"[^{_WHITE}]"))
    first = filled.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    ended = F.col("text").rlike(f"[.!?][{_WHITE}]*\\z")
    fault = (
        F.when(~F.col("text").rlike(f"[^{_WHITE}]"), BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~ended, TRUNCATED)
        .otherwise(SOUND)
    )
    found = placed.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    return saved(found.withColumn("fault", fault).drop("first"), "faulty-turns")


BLOCKS = "conv_id long, start long, illegal long, opens string, closes string, paths map<string,struct<cost:long,audit:string>>"
PLANS = "conv_id long, cost long, audit string, illegal long, edits array<struct<start:long,due:string,audit:string>>"
LEGAL = ("su", "ua", "au")


def _mapped(rows: DataFrame, make, schema: str) -> DataFrame:
    """``make`` applied to each row, a dict, in Arrow batches; ``conv_id`` keeps its type."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = schema.replace("conv_id long", f"conv_id {kind}", 1)
    arrow = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = [out for row in batch.slice(at, 500).to_pylist() for out in make(row)]
                yield pa.RecordBatch.from_pylist(made, arrow)

    return rows.mapInArrow(run, schema)


def repair_plans(placed: DataFrame) -> DataFrame:
    """Per conversation: the cheapest repair's cost and audit, its edits by block, and its illegal neighbours."""
    code = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), "fault")
    turns = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))["code"].alias("codes")
    )

    def parsed(row: dict) -> Iterator[dict]:
        codes = [tuple(c) for c in row["codes"]]
        initials = [initial for initial, _ in codes]
        paths = {}
        for entry in ENTRIES:
            for top, (cost, audit) in parse(codes, entry).items():
                paths[f"{entry} {top}"] = {"cost": cost, "audit": audit}
        yield {
            "conv_id": row["conv_id"], "start": row["start"], "opens": initials[0], "closes": initials[-1],
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "paths": list(paths.items()),
        }

    def chained(row: dict) -> Iterator[dict]:
        tops: dict = {"start": (0, "", None)}
        illegal, closes = 0, None
        for block in row["blocks"]:
            following: dict = {}
            for ends, path in block["paths"]:
                entry, top = ends.split()
                if entry in tops:
                    cost, audit, _ = tops[entry]
                    found = (cost + path["cost"], audit + path["audit"])
                    if top not in following or found < following[top][:2]:
                        following[top] = (*found, (tops[entry][2], block["start"], path["audit"]))
            tops = following
            illegal += block["illegal"] + (closes is not None and closes + block["opens"] not in LEGAL)
            closes = block["closes"]
        cost, audit, chain = min((tops[top] for top in COMPLETE if top in tops), key=lambda found: found[:2])
        # Exchanges are pairs, so turns after the repair that are odd in number begin with a system turn.
        edits, left = [], 0
        while chain:
            chain, start, part = chain
            left += len(part) - part.count("D")
            edits.append({"start": start, "due": "ua"[left % 2], "audit": part})
        yield {"conv_id": row["conv_id"], "cost": cost, "audit": audit, "illegal": illegal, "edits": edits}

    blocks = _mapped(turns, parsed, BLOCKS)
    each = F.struct(*(name for name in blocks.columns if name != "conv_id"))
    # Maps have no order, so blocks are sorted by their start alone.
    in_order = F.array_sort(F.collect_list(each), lambda a, b: F.when(a["start"] < b["start"], -1).otherwise(1))
    return saved(_mapped(blocks.groupBy("conv_id").agg(in_order.alias("blocks")), chained, PLANS), "repair-plans")


EDITS = "conv_id long, start long, position int, edit string, place long, due string"


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, start and position (their order), edit, role and text."""

    def edited(row: dict) -> Iterator[dict]:
        place, due = row["start"], row["due"]
        for position, edit in enumerate(row["audit"]):
            if edit != "D":
                yield {
                    "conv_id": row["conv_id"], "start": row["start"], "position": position, "edit": edit,
                    "place": None if edit == "I" else place, "due": ROLES[due],
                }
                due = "a" if due == "u" else "u"
            place += edit != "I"

    edits = _mapped(plans.select("conv_id", F.explode("edits").alias("e")).select("conv_id", "e.*"), edited, EDITS)
    kept = edits.filter("place IS NOT NULL").join(placed.select("place", "role", "text"), "place")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due"))
    columns = ["conv_id", "start", "position", "edit"]
    inserted = edits.filter("place IS NULL").select(*columns, F.col("due").alias("role"), F.lit("").alias("text"))
    return kept.select(*columns, role.alias("role"), "text").union(inserted)


def _digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: the digest of its turns as ``role:text``, joined by line breaks, streamed in order."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, digests = [], []
            for conversation, turn in zip(batch.column(0).to_pylist(), batch.column(1)):
                if running is None or conversation != current:
                    if running is not None:
                        ids.append(current), digests.append(running.hexdigest())
                    current, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(turn.as_py().encode())
            yield pa.record_batch([pa.array(ids, batch.schema[0].type), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
        if running is not None:
            yield pa.record_batch([pa.array([current], batch.schema[0].type), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "start", "position")
    turns = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("turn"))
    return turns.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations``: its faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal``
    the neighbours that no sound conversation has.  A conversation without turns has no
    faults and an empty repair.
    """
    placed = placed_turns(turns)
    plans = repair_plans(placed)
    faults = placed.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == code).alias(name) for name, code in FAULTS.items()),
    )
    found = conversations.select("conv_id").distinct()
    for part in (faults, plans.drop("edits"), _digests(repaired_turns(placed, plans))):
        found = found.unionByName(part, allowMissingColumns=True)
    # One row per part and conversation, so each maximum is the only value; ids may be null.
    numbers = ("gaps", *FAULTS, "illegal", "cost")
    return found.groupBy("conv_id").agg(
        *(F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in numbers),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
