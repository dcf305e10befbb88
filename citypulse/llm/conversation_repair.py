"""Repair conversations with the fewest, cheapest edits, by lightest derivations.

A repaired conversation may begin with a system turn, and then user and assistant turns
alternate, ending with the assistant.  Each row is kept, given another role or deleted,
and empty turns may be inserted.

An item states that some stretch of rows leads from one state of this grammar to
another.  Edits of single rows are axioms; two items of neighbouring stretches deduce
one of the joint stretch, at the sum of their costs and with their edits in a row.  An
agenda pops items by (cost, rows, edits).  A deduced item never comes before those it
is made of, and appending the same edits never swaps two items of one stretch, so an
item is final when it is popped, and the search ends with the first whole repair.

A conversation of any length is cut into pieces; long pieces are reduced to their items
where they lie, and only these items and one character for each row come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from citypulse.llm.graph import materialize

Item = tuple[int, int]  # states before and after a stretch
Items = dict[Item, tuple[int, str]]  # cost and edits

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # by initial of the role
COMPLETE = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a row costs nothing
INITIALS, FAULTS = "uas?", ("", "truncated", "blank", "duplicate")
CODES = "abcdefghijklmnop"  # one for each fault and initial
PIECE_ROWS, PIECE_BYTES = 512, 1 << 22
BLANKS = " \t\n\x0b\f\r"
SPAN = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
PIECE = pa.schema([
    ("conv", pa.string()), ("at", pa.int64()), ("codes", pa.string()), ("spans", pa.list_(SPAN)), ("first", pa.int64()),
    ("last", pa.int64()), ("distinct", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
PLAN = pa.struct([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("parts", pa.list_(pa.struct([("at", pa.int64()), ("state", pa.int32()), ("edits", pa.string())]))),
])
DIGEST = pa.schema([("conv", pa.string()), ("digest", pa.string())])


def _row_items(code: str) -> Items:
    """What one row can be turned into, with turns inserted before it; the empty code is the conversation's end."""
    items: Items = {}
    if code:
        fault, initial = divmod(CODES.index(code), 4)
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        for state in range(4):
            items[state, state] = (DELETE, "D")
            if fault < 2:
                for role in "ua":
                    if (state, role) in NEXT:
                        items[state, NEXT[state, role]] = (REROLE + extra, "R")
                if (state, INITIALS[initial]) in NEXT:
                    items[state, NEXT[state, INITIALS[initial]]] = (extra, "K")
    else:
        items = {(state, state): (0, "") for state in range(4)}
    for _ in range(3):  # more turns in a row lead nowhere new
        for (before, after), (cost, edits) in list(items.items()):
            for (state, role), reached in NEXT.items():
                if reached == before and role != "s":
                    made = (cost + INSERT, "I" + edits)
                    items[state, after] = min(items.get((state, after), made), made)
    return items


ROW_ITEMS = {code: _row_items(code) for code in ["", *CODES]}


def lightest(leaves: list[Items], goals: frozenset[Item] | None = None) -> Items:
    """Lightest items of all leaves together; with ``goals``, only the first of them that is final."""
    agenda: list[tuple] = []
    final: dict[tuple[int, int], Items] = {}  # by stretch of leaves
    parts: dict[tuple[int, int], tuple] = {}  # a stretch's parent and sibling, and whether it is the left one

    def split(start: int, end: int) -> None:
        todo = [(start, end)]
        while todo:
            start, end = todo.pop()
            final[start, end] = {}
            if end - start == 1:
                for item, (cost, edits) in leaves[start].items():
                    heappush(agenda, (cost, 1, edits, start, end, item))
                continue
            middle = (start + end) // 2
            parts[start, middle] = (start, end), (middle, end), True
            parts[middle, end] = (start, end), (start, middle), False
            todo += [(start, middle), (middle, end)]

    split(0, len(leaves))
    whole = final[0, len(leaves)]
    while agenda:
        cost, _, edits, start, end, item = heappop(agenda)
        known = final[start, end]
        if item in known:
            continue
        known[item] = cost, edits
        if (start, end) not in parts:
            if goals is not None and item in goals:
                return {item: known[item]}
            continue
        (first, last), sibling, is_left = parts[start, end]
        for other, (other_cost, other_edits) in final[sibling].items():
            if is_left and item[1] == other[0]:
                joint = (item[0], other[1])
                joined = edits + other_edits
            elif not is_left and other[1] == item[0]:
                joint = (other[0], item[1])
                joined = other_edits + edits
            else:
                continue
            if joint not in final[first, last]:
                heappush(agenda, (cost + other_cost, last - first, joined, first, last, joint))
    return whole


GOALS = frozenset((0, state) for state in COMPLETE)


@lru_cache(1 << 16)
def repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of rows with these codes; of equal costs the least edits."""
    return next(iter(lightest([ROW_ITEMS[code] for code in [*codes, ""]], GOALS).values()))


def code_of(role: str, text: str, seen: bool) -> str:
    """The character that stands for a row's first fault and its role's initial."""
    words = text.strip(BLANKS)
    fault = 2 if not words else 3 if seen else 1 if words[-1] not in ".!?" else 0
    initial = INITIALS.find(role[:1]) if role[:1] in ("u", "a", "s") else 3
    return CODES[4 * fault + initial]


def follow(state: int, edits: str, turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """Apply edits to rows; returns the state reached and the repaired turns."""
    rows, kept = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == 2 else "user"
        state = NEXT[state, role[0]]
        kept.append((role, text))
    return state, kept


def _pieces(batches: Iterator[pa.RecordBatch], piece_rows: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into pieces of one conversation each, numbered in the order of partitions."""
    at = TaskContext.get().partitionId() << 33
    held: list[tuple] = []
    ready: list[dict] = []
    size, ready_size, last = 0, 0, None

    def piece() -> dict:
        codes = "".join(row[3] for row in held)
        items = lightest([ROW_ITEMS[code] for code in codes]).items() if len(held) >= piece_rows else None
        turns = [row[0] for row in held if row[0] is not None]
        return {
            "conv": last[0], "at": at, "codes": codes, "first": min(turns, default=None), "last": max(turns, default=None),
            "distinct": len(set(turns)), "turns": [{"role": row[1], "text": row[2]} for row in held],
            "spans": None if items is None else [{"before": i[0], "after": i[1], "cost": c, "audit": e} for i, (c, e) in items],
        }

    for batch in batches:
        for conv, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
            row = (conv, turn, role, text)
            if held and (conv != last[0] or len(held) == piece_rows or size > PIECE_BYTES):
                ready.append(piece())
                ready_size += size
                at, held, size = at + 1, [], 0
                if ready_size > PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(ready, PIECE)
                    ready, ready_size = [], 0
            held.append((turn, role, text, code_of(role, text, seen or row == last)))
            size += len(text) + 50
            last = row
    if held:
        ready.append(piece())
    yield pa.RecordBatch.from_pylist(ready, PIECE)


def _plan(pieces: list[dict]) -> dict:
    """What is wrong with one conversation, its cheapest repair, and the part of it for each piece."""
    codes = "".join(piece["codes"] for piece in pieces)
    if all(piece["spans"] is None for piece in pieces):
        cost, audit = repair(codes)
    else:
        leaves: list[Items] = []
        for piece in pieces:
            if piece["spans"] is None:
                leaves += [ROW_ITEMS[code] for code in piece["codes"]]
            else:
                leaves.append({(s["before"], s["after"]): (s["cost"], s["audit"]) for s in piece["spans"]})
        cost, audit = next(iter(lightest([*leaves, ROW_ITEMS[""]], GOALS).values()))
    parts, place, state = [], 0, 0
    for piece in pieces:
        start, begin, rows = place, state, 0
        while place < len(audit) and (rows < len(piece["codes"]) or piece is pieces[-1]):
            edit = audit[place]
            if edit != "D":
                kept = INITIALS[CODES.index(piece["codes"][rows]) % 4] if edit == "K" else "a" if state == 2 else "u"
                state = NEXT[state, kept]
            rows += edit != "I"
            place += 1
        parts.append({"at": piece["at"], "state": begin, "edits": audit[start:place]})
    initials = "".join(INITIALS[CODES.index(code) % 4] for code in codes)
    turns = [piece for piece in pieces if piece["distinct"]]
    shared = sum(a["last"] == b["first"] for a, b in zip(turns, turns[1:]))  # turns that two pieces have
    span = turns[-1]["last"] - turns[0]["first"] + 1 if turns else 0
    return {
        "gaps": span - sum(piece["distinct"] for piece in turns) + shared,
        **{name: sum(FAULTS[CODES.index(code) // 4] == name for code in codes) for name in FAULTS[1:]},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
        "cost": cost, "audit": audit, "parts": parts,
    }


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    piece_rows: int = PIECE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of all conversations.

    Rows are taken by turn, NULL turns first, then by role and text; a NULL role or text
    counts as a blank.  A row's first fault counts: blank, duplicate (role and text were
    there before) or truncated (no full stop, exclamation or question mark at the end).
    Blank and duplicate rows can only be deleted.  Other columns are ignored.

    Reports: the conversation, ``gaps`` in its turns, ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` neighbours, ``cost``, and ``audit``, the edits (keep,
    rerole, delete, insert) by their initials.  Repaired turns come in pieces:
    ``(<conv_col>, at, turns)``, of at most ``piece_rows`` rows, to be read in the order of ``at``.
    """
    kind = rows.schema[conv_col].dataType
    whole = rows.select(
        F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    ).withColumn("key", F.md5(F.concat_ws("\n", F.md5("role"), "text")))
    first = whole.groupBy("conv", "key").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("conv").alias("of"), F.col("key").alias("again"), "first")
    later = F.coalesce(F.struct(F.col("turn").isNotNull(), "turn") > F.col("first"), F.lit(False))
    marked = whole.join(first, (F.col("key") == F.col("again")) & F.col("conv").eqNullSafe(F.col("of")), "left").withColumn("seen", later)
    order = ["conv", "turn", "role", "text"]
    ranged = marked.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "seen")
    pieces = materialize(ranged.mapInArrow(lambda batches: _pieces(batches, piece_rows), from_arrow_schema(PIECE)))

    @F.arrow_udf(from_arrow_type(PLAN))
    def plan(conversations: pa.Array) -> pa.Array:
        return pa.array([_plan(pieces) for pieces in conversations.to_pylist()], PLAN)

    @F.arrow_udf(from_arrow_type(PIECE.field("turns").type))
    def apply(turns: pa.Array, states: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(turns.to_pylist(), states.to_pylist(), edits.to_pylist())
        repaired = [follow(state, edit, [(t["role"], t["text"]) for t in piece])[1] for piece, state, edit in rows]
        return pa.array([[{"role": r, "text": t} for r, t in piece] for piece in repaired], PIECE.field("turns").type)

    outline = F.struct("at", "codes", "spans", "first", "last", "distinct")
    plans = pieces.groupBy("conv").agg(F.array_sort(F.collect_list(outline)).alias("pieces"))
    plans = materialize(plans.select(F.col("conv").cast(kind).alias(conv_col), plan("pieces").alias("plan")))
    parts = plans.select(F.inline("plan.parts"))
    repaired = pieces.join(parts, "at").select(F.col("conv").cast(kind).alias(conv_col), "at", apply("turns", "state", "edits").alias("turns"))
    return plans.select(conv_col, "plan.*").drop("parts"), repaired


def digest_turns(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read piece by piece: ``(<conv_col>, repaired_sha256)``."""
    kind = repaired.schema[conv_col].dataType
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    pieces = repaired.select(F.col(conv_col).cast("string").alias("conv"), "at", F.size("turns").alias("n"), lines.alias("lines"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, empty = None, None, True
        for batch in batches:
            done = []
            for conv, n, text in zip(*(batch.column(name).to_pylist() for name in ("conv", "n", "lines"))):
                if sha is None or conv != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha, empty = conv, hashlib.sha256(), True
                if n:
                    sha.update(text.encode() if empty else b"\n" + text.encode())
                    empty = False
            yield pa.RecordBatch.from_pylist([{"conv": c, "digest": d} for c, d in done], DIGEST)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([{"conv": current, "digest": sha.hexdigest()}], DIGEST)

    digests = pieces.repartition("conv").sortWithinPartitions("conv", "at").mapInArrow(digest, from_arrow_schema(DIGEST))
    return digests.select(F.col("conv").cast(kind).alias(conv_col), F.col("digest").alias("repaired_sha256"))
