"""Find the cheapest edits that make the turns of a conversation alternate, by iterative-deepening A*.

A sound conversation may open with a system turn; after it, user and assistant take turns,
the assistant last. A turn can be kept, given another role or deleted, and an empty turn can
be inserted. The search goes depth first, edits in the order of their letters, under a cost
bound that rises to the lowest total it had to turn down, so the first repair it completes is
the cheapest one and the first in the alphabet among equals. States that failed with as much
left to spend are not tried again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

# What the turns so far end with. A repair may end after no turn at all or after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INITIALS = {USER: "u", ASSISTANT: "a"}
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` of an earlier turn, ``truncated``, or None."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        if not text:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _edits(initial: str, fault: str | None, state: int, delete: int = COSTS[DELETE]):
    """The edits of a turn after ``state`` in the order of their letters: letter, cost, turns used up, next state."""
    must_go, after = fault in ("blank", "duplicate"), _NEXT[state]
    stays = TRUNCATED if fault == "truncated" else 0
    yield DELETE, COSTS[DELETE] if fault else delete, 1, state
    yield INSERT, COSTS[INSERT], 0, after
    if not must_go:
        if initial == _INITIALS[after]:
            yield KEEP, stays, 1, after
        elif initial == "s" and state == NOTHING:
            yield KEEP, stays, 1, SYSTEM
        yield REROLE, COSTS[REROLE] + stays, 1, after


def _least_costs(turns: list[tuple[str, str | None]]) -> list[list[int]]:
    """For each place and state, what the rest costs at least: its price if sound turns were as cheap to delete as to re-role."""
    rest = [[0, COSTS[INSERT] * 2, COSTS[INSERT], 0]]
    for initial, fault in reversed(turns):
        later, here = rest[-1], [0] * 4
        moves = {state: list(_edits(initial, fault, state, delete=COSTS[REROLE])) for state in range(4)}
        for state in range(4):
            here[state] = min(cost + later[after] for _, cost, used, after in moves[state] if used)
        for _ in range(2):  # up to two turns may be inserted first
            for state in range(4):
                here[state] = min(here[state], COSTS[INSERT] + here[_NEXT[state]])
        rest.append(here)
    return rest[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns given by role initial and fault."""
    rest = _least_costs(turns)
    bound = rest[0][NOTHING]
    while True:
        failed, over = {}, None
        stack = [(0, NOTHING, 0, None)]
        while stack:
            place, state, spent, path = stack.pop()
            if spent + rest[place][state] > bound:
                over = min(over or spent + rest[place][state], spent + rest[place][state])
                continue
            if failed.get((place, state), -1) >= bound - spent:
                continue
            failed[place, state] = bound - spent  # looked up only once all that follows from here has been tried
            if place == len(turns) and state in (NOTHING, ASSISTANT):
                letters = []
                while path:
                    letter, path = path
                    letters.append(letter)
                return spent, "".join(reversed(letters))
            if place == len(turns):
                moves = [(INSERT, COSTS[INSERT], 0, _NEXT[state])]
            else:
                moves = list(_edits(*turns[place], state))
            stack += [(place + used, after, spent + cost, (letter, path)) for letter, cost, used, after in reversed(moves)]
        bound = over


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, rest, state = [], iter(turns), NOTHING
    for letter in letters:
        role, text = (None, "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter == KEEP and role[:1] == "s":
            state = SYSTEM
        else:
            state = _NEXT[state]
            role = role if letter == KEEP else ROLES[_INITIALS[state]]
        out.append((role, text))
    return out


_AUDIT = pa.schema([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(df: DataFrame) -> DataFrame:
    """One row per ``conv_id``: what is wrong with its turns, the cheapest edits and the repaired turns.

    ``df`` has ``conv_id, turn, role, text``; turns stand in the order of ``turn``, nulls first, then of
    role and text. A null role or text counts as one space, so such a text is blank. ``gaps`` counts the
    numbers missing between the first and the last turn, ``illegal`` the neighbours whose roles may not
    follow each other, ``audit`` has a letter for each edit. Rows without a conversation are left out;
    other columns are ignored. A task reads one conversation whole, as its edits depend on each other.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    whole = df.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches):
        for batch in batches:
            schema = _AUDIT.insert(0, batch.schema.field("conv_id"))
            yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], **audit(row["turns"])} for row in batch.to_pylist()], schema=schema)

    counts = ", ".join(f"{field.name} long" for field in _AUDIT if field.type == pa.int64())
    kind = df.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired array<struct<role:string,text:string>>")


def audit(rows: list[dict]) -> dict:
    """The report on one conversation's ``turn``, ``role`` and ``text`` in order."""
    turns, numbers = [(row["role"], row["text"]) for row in rows], {row["turn"] for row in rows} - {None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, letters = cheapest_edits(list(zip(initials, found, strict=True)))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": letters, "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, letters)]}
