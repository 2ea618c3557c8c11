"""Repairing the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A turn may be kept, given the other role or deleted, and an empty turn may be
inserted. A small automaton says which role may follow, and what a run of turns can do to its state
is a transfer matrix: for every pair of states the least cost and the edits that reach it. Matrices
of neighbouring runs multiply, with the minimum for the sum and the sum for the product.

Conversations repeat themselves, so their turns are written as symbols of role and fault, and pairs
of symbols that recur are replaced by rules (Re-Pair). The matrix of a rule is the product of its two
parts and serves every conversation that uses it. Edits are kept as ropes, which share their parts.

Turns are sorted across tasks and cut into runs, so a conversation of any length is spread over many
tasks. One that spans several runs is put together from the matrices of its runs.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryman.llm.text import WHITE_SPACE, landed

# States: nothing yet, after a system, a user and an assistant turn.
START, STATES = 0, range(4)
ACCEPTED = (0, 3)
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role that an added or changed turn takes in each state, and where it leads.
WANTED = ("user", "user", "assistant", "user")
AFTER_WANTED = (2, 2, 3, 2)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Stands before the first turn of a conversation.
BEGIN = "^"
LEAST_USES = 8
FIRST_RULE = 0x100

COUNTS = ("blank", "duplicate", "truncated", "illegal")
RUN_SCHEMA = ("conv_id bigint, place bigint, whole boolean, turns array<struct<role:string,text:string>>, symbols string, "
              "first_role string, last_role string, first_turn bigint, last_turn bigint, distinct_turns bigint, "
              + ", ".join(f"{c} bigint" for c in COUNTS))
MATRIX_SCHEMA = "conv_id bigint, place bigint, costs array<bigint>, edits array<string>"
PASSAGE_SCHEMA = "place bigint, begins boolean, entry int, leaves int"

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


# ----- edits and matrices --------------------------------------------------------------------

def letters(rope: Rope) -> Iterator[str]:
    """The edits of a rope from left to right."""
    parts = [rope]
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            yield from part
        else:
            parts += part[1], part[0]


def better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether edits ``a`` cost less than ``b``, or as much and come first by letters.

    Equally costly edits of the same turns are never the beginning of one another: what is left over
    would be insertions, which cost. So the better part always belongs to the better whole.
    """
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return next((x < y for x, y in zip(letters(a[1]), letters(b[1])) if x != y), False)


def product(left: Matrix, right: Matrix) -> Matrix:
    found: Matrix = {}
    for (i, k), (cost, edits) in left.items():
        for j in STATES:
            if (k, j) in right:
                more, later = right[k, j]
                whole = cost + more, (edits, later) if edits and later else edits or later
                if better(whole, found.get((i, j))):
                    found[i, j] = whole
    return found


def symbol_matrices() -> dict[str, Matrix]:
    """The matrix of every symbol, insertions behind the turn included.

    A turn is ``x`` if it must go, else its role as one of ``s``, ``u``, ``a`` and ``o`` (any other), in
    upper case if its text is truncated.
    """
    inserts: Matrix = {(i, i): (0, "") for i in STATES}
    for i in STATES:
        one = AFTER_WANTED[i]
        for j, edits in ((one, "I"), (AFTER_WANTED[one], "II")):
            if better((INSERT * len(edits), edits), inserts.get((i, j))):
                inserts[i, j] = INSERT * len(edits), edits
    matrices = {BEGIN: inserts}
    for symbol in "xsuaoSUAO":
        turn: Matrix = {(i, i): (DELETE, "D") for i in STATES}
        fault = TRUNCATED if symbol.isupper() else 0
        for i in STATES if symbol != "x" else ():
            options = [(REROLE + fault, "R", AFTER_WANTED[i])]
            if (i, symbol.lower()) in MOVES:
                options.append((KEEP + fault, "K", MOVES[i, symbol.lower()]))
            for cost, edit, j in options:
                if better((cost, edit), turn.get((i, j))):
                    turn[i, j] = cost, edit
        matrices[symbol] = product(turn, inserts)
    return matrices


def replace_pairs(text: str, least_uses: int = LEAST_USES) -> tuple[str, list[tuple[str, str]]]:
    """``text`` with its most frequent pair of symbols replaced by a new one, again and again.

    Returns the shorter text and the pair behind every new symbol, which are numbered from
    ``FIRST_RULE``. Lines stay apart. A pair stays if it occurs fewer than ``least_uses`` times, or makes up
    less than a two-thousandth of the text, which bounds the number of rules.
    """
    rules: list[tuple[str, str]] = []
    least_uses = max(least_uses, len(text) // 2000)
    while len(text) > 1:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        pairs, uses = np.unique(pairs[(codes[:-1] != 10) & (codes[1:] != 10)], return_counts=True)
        if not len(pairs) or uses.max() < least_uses:
            break
        pair = int(pairs[uses.argmax()])
        rule = chr(pair >> 21), chr(pair & (1 << 21) - 1)
        text = text.replace("".join(rule), chr(FIRST_RULE + len(rules)))
        rules.append(rule)
    return text, rules


def sequence_matrices(sequences: list[str], entries: list[int | None]) -> list[Matrix]:
    """The matrix of every sequence of symbols; with an entry state, only its row for that state."""
    matrices = symbol_matrices()
    text, rules = replace_pairs("\n".join(sequences))
    for i, (left, right) in enumerate(rules):
        matrices[chr(FIRST_RULE + i)] = product(matrices[left], matrices[right])
    found = []
    for line, entry in zip(text.split("\n"), entries, strict=True):
        total: Matrix = {(i, i): (0, "") for i in (STATES if entry is None else (entry,))}
        for symbol in line:
            total = product(total, matrices[symbol])
        found.append(total)
    return found


def edited(turns: list[dict], edits: str, state: int = START) -> list[dict]:
    """``turns`` after ``edits``, beginning in ``state``."""
    rest, kept = iter(turns), []
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = MOVES[state, turn["role"][:1]]
        else:
            turn = {"role": WANTED[state], "text": turn["text"]}
            state = AFTER_WANTED[state]
        kept.append(turn)
    return kept


# ----- runs of turns --------------------------------------------------------------------------

def _fault(text: Column, earlier: Column) -> Column:
    solid = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(solid == "", "b").when(earlier, "d")
            .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their fault, sorted by conversation and turn over all partitions.

    A text that was said before in the same role is found in a window of its own copies only, so one
    long conversation doesn't gather in one task. Different rows of one turn stand in a fixed order.
    """
    plain = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.left("role", F.lit(1))
    marked = plain.withColumn("nth", F.row_number().over(copies)).select(
        "*", F.xxhash64("role", "text").alias("tie"), _fault(F.col("text"), F.col("nth") > 1).alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
    order = ["conv_id", "turn", "tie", "nth"]
    return marked.repartitionByRange(*order).sortWithinPartitions(*order)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and batch, with its turns and counts."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = batch["conv_id"].fill_null(-1 << 63).to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], n]
        fault, initial = ("".join(batch[c].to_pylist()) for c in ("fault", "initial"))
        fault, initial = (np.frombuffer(x.encode(), np.uint8) for x in (fault, initial))
        symbol = np.where(fault == ord("t"), initial - 32, np.where(fault == ord("-"), initial, ord("x"))).astype(np.uint8)
        numbered = ~np.asarray(batch["turn"].is_null())
        turn = batch["turn"].fill_null(0).to_numpy()
        inner = np.ones(n, bool)
        inner[starts] = False
        before = np.roll(initial, 1)
        legal = sum((before == ord(x)) & (initial == ord(y)) for x, y in ("su", "ua", "au")) > 0
        fresh = numbered & ~(inner & np.roll(numbered, 1) & (np.roll(turn, 1) == turn))
        per_run = lambda flags: np.add.reduceat(flags.astype(np.int64), starts)
        # Unnumbered turns come first.
        first = np.minimum(starts + per_run(~numbered), n - 1)
        whole = np.ones(len(starts), bool)
        whole[[0, -1]] = False
        spelled, roles = symbol.tobytes().decode(), initial.tobytes().decode()
        none = ~numbered[ends - 1]
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].take(pa.array(starts)), pa.array(np.arange(len(starts)) + place), pa.array(whole),
            pa.ListArray.from_arrays(pa.array(np.r_[starts, n], pa.int32()), pa.StructArray.from_arrays(
                [batch["role"], batch["text"]], ["role", "text"])),
            pa.array([spelled[a:b] for a, b in zip(starts, ends, strict=True)]),
            pa.array([roles[a] for a in starts]), pa.array([roles[b - 1] for b in ends]),
            pa.array(turn[first], mask=none), pa.array(turn[ends - 1], mask=none), pa.array(per_run(fresh)),
            pa.array(per_run(fault == ord("b"))), pa.array(per_run(fault == ord("d"))),
            pa.array(per_run(fault == ord("t"))), pa.array(per_run(inner & ~legal)),
        ], ["conv_id", "place", "whole", "turns", "symbols", "first_role", "last_role", "first_turn", "last_turn",
            "distinct_turns", *COUNTS])
        place += len(starts)


def _run_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = [(i, j) for i in STATES for j in STATES]
    for batch in batches:
        found = sequence_matrices(batch["symbols"].to_pylist(), [None] * batch.num_rows) if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"], batch["place"], pa.array([[m[c][0] if c in m else None for c in cells] for m in found],
                                                       pa.list_(pa.int64())),
            pa.array([["".join(letters(m[c][1])) if c in m else None for c in cells] for m in found],
                     pa.list_(pa.string()))], ["conv_id", "place", "costs", "edits"])


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of one conversation after another, without holding them."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    return (group for _, group in itertools.groupby(rows, key=lambda r: r["conv_id"]))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which the best repair of a conversation enters and leaves each of its runs."""
    for group in _by_conversation(batches):
        best = {j: (cost, edits, None) for (i, j), (cost, edits) in symbol_matrices()[BEGIN].items() if i == START}
        places = []
        for row in group:
            places.append(row["place"])
            reached: dict[int, tuple] = {}
            for at, (cost, edits) in enumerate(zip(row["costs"], row["edits"], strict=True)):
                i, j = divmod(at, len(STATES))
                if cost is not None and i in best:
                    whole = best[i][0] + cost, (best[i][1], edits), (j, (i, best[i][2]))
                    if better(whole[:2], reached.get(j) and reached[j][:2]):
                        reached[j] = whole
            best = reached
        end = None
        for j in ACCEPTED:
            if j in best and better(best[j][:2], end and end[:2]):
                end = best[j]
        states, link = [], end[2]
        for _ in places:
            leaves, (entry, link) = link
            states.append((entry, leaves))
        states.reverse()
        # Insertions before the first turn belong to the first run.
        states[0] = START, states[0][1]
        yield pa.RecordBatch.from_arrays([
            pa.array(places, pa.int64()), pa.array([i == 0 for i in range(len(places))]),
            pa.array([s[0] for s in states], pa.int32()), pa.array([s[1] for s in states], pa.int32())],
            ["place", "begins", "entry", "leaves"])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [(BEGIN * (begins is not False) + symbols, entry or START, leaves) for symbols, begins, entry, leaves in
                zip(*(batch[c].to_pylist() for c in ("symbols", "begins", "entry", "leaves")), strict=True)]
        distinct = list(dict.fromkeys((symbols, entry) for symbols, entry, _ in ways))
        matrices = dict(zip(distinct, sequence_matrices([s for s, _ in distinct], [e for _, e in distinct]),
                            strict=True)) if distinct else {}
        chosen: dict[tuple, tuple[int, str]] = {}
        for way in dict.fromkeys(ways):
            best = None
            for j in ACCEPTED if way[2] is None else (way[2],):
                found = matrices[way[:2]].get((way[1], j))
                if found and better(found, best):
                    best = found
            chosen[way] = best[0], "".join(letters(best[1]))
        repaired = [edited(turns, chosen[way][1], way[1])
                    for turns, way in zip(batch["turns"].to_pylist(), ways, strict=True)]
        columns = {name: batch[name] for name in batch.schema.names if name not in ("begins", "entry", "leaves", "symbols")}
        columns["turns"] = pa.array(repaired, batch.schema.field("turns").type)
        columns["cost"] = pa.array([chosen[way][0] for way in ways], pa.int64())
        columns["audit"] = pa.array([chosen[way][1] for way in ways], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The repaired runs of all conversations, landed: a row per run, in order of ``place``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A null role or text counts as
    empty, turns without a number come first, and rows without a conv_id are one conversation. Blank
    turns and turns that repeat an earlier role and text are always deleted. No rows give no rows.

    A conversation has one run if ``whole``, else several. A run has its repaired ``turns``, the ``cost``
    and the edits (``audit``: a letter each for keep, rerole, delete and insert), the number of turns with
    each fault before the repair, and what is needed to add up neighbouring runs.
    """
    runs = landed(spark, ordered_turns(turns).select("conv_id", "turn", "role", "text", "fault", "initial")
                  .mapInArrow(_runs, RUN_SCHEMA), "conversation-runs")
    matrices = runs.where("not whole").select("conv_id", "place", "symbols").mapInArrow(_run_matrices, MATRIX_SCHEMA)
    passages = landed(spark, matrices.repartition("conv_id").sortWithinPartitions("conv_id", "place")
                      .mapInArrow(_passages, PASSAGE_SCHEMA), "conversation-passages")
    schema = runs.drop("symbols").schema.add("cost", "long").add("audit", "string")
    ways = runs.join(passages, "place", "left").select(*runs.columns, "begins", "entry", "leaves")
    return landed(spark, ways.mapInArrow(_repair, schema), "repaired-conversations")


# ----- one row per conversation -----------------------------------------------------------------

REPORT = ["conv_id", "gaps", *COUNTS, "cost", "audit", "repaired_sha256"]
REPORT_SCHEMA = ("conv_id bigint, gaps bigint, " + "".join(f"{c} bigint, " for c in COUNTS)
                 + "cost bigint, audit string, repaired_sha256 string")


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _by_conversation(batches):
        total: dict = {}
        audit, digest = [], hashlib.sha256()
        empty = True
        for run in group:
            for turn in run["turns"]:
                digest.update(("" if empty else "\n").encode() + f"{turn['role']}:{turn['text']}".encode())
                empty = False
            audit.append(run["audit"])
            if not total:
                total = run
                continue
            for name in ("cost", "distinct_turns", *COUNTS):
                total[name] += run[name]
            total["illegal"] += total["last_role"] + run["first_role"] not in ("su", "ua", "au")
            total["distinct_turns"] -= total["last_turn"] is not None and total["last_turn"] == run["first_turn"]
            if total["first_turn"] is None:
                total["first_turn"] = run["first_turn"]
            total["last_role"], total["last_turn"] = run["last_role"], run["last_turn"]
        gaps = 0 if total["first_turn"] is None else total["last_turn"] - total["first_turn"] + 1 - total["distinct_turns"]
        row = total | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pydict({name: pa.array([row[name]], pa.string() if name in ("audit", "repaired_sha256")
                                                         else pa.int64()) for name in REPORT})


def repair_report(runs: DataFrame) -> DataFrame:
    """One row per conversation from the runs of ``repair_conversations``.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours
    whose roles can't follow each other. ``repaired_sha256`` is the digest of the repaired turns as lines
    of ``role:text``. The runs of a long conversation pass through one task one by one, since a digest
    reads its text in order.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns"), F.lit(0))
    alone = runs.where("whole").withColumns({"gaps": gaps, "repaired_sha256": F.sha2(lines, 256)}).select(REPORT)
    spread = (runs.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "place")
              .mapInArrow(_joined_runs, REPORT_SCHEMA))
    return alone.union(spread)
