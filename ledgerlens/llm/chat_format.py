"""Chat records of many layouts as turns, and turns as training text, in SQL functions only.

A record's fingerprint is the hash of those of its nested field paths that any layout
uses. It selects the declared mapping that turns the record into roles and texts, so
a new layout is one more entry of ``LAYOUTS``.

The training text marks turns like this::

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

A text that holds such marks itself can't be taken for them: ``<|`` becomes ``<\\|``, and any
backslashes already between the two signs gain one, which ``unescaped`` takes back.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role: string, text: string>>"

# Layouts with a list of turns: the list, its fields for role and text, other fields a record may have
# beside the list, and names of roles that differ from ours.
TURN_LISTS = {
    "messages": ("messages", "role", "content", ["prompt", "system"], {}),
    "conversations": ("conversations", "from", "value", ["system"], {"human": "user", "gpt": "assistant"}),
    "turns": ("turns", "role", "text", [], {}),
}
# Layouts with a field for each turn: role and field. Fields in brackets may be missing.
TURN_FIELDS = {
    "instruction": [("system", "[system]"), ("user", "instruction"), ("user", "[input]"), ("assistant", "output")],
    "prompt": [("system", "[system]"), ("user", "prompt"), ("assistant", "completion")],
    "response": [("system", "[system]"), ("user", "prompt"), ("assistant", "response")],
    "question": [("system", "[system]"), ("user", "[context]"), ("user", "question"), ("assistant", "answer")],
}


def _subsets(items: list[str]):
    return chain.from_iterable(combinations(items, n) for n in range(len(items) + 1))


def _path_sets() -> dict[str, list[str]]:
    """For each layout, the sets of field paths that its records can have, as sorted text."""
    found = {}
    for name, (items, role, text, beside, _) in TURN_LISTS.items():
        # The system text beside a list is part of the chat, other fields beside it are not.
        within = [[items], [items, f"{items}[].{role}", f"{items}[].{text}"]]
        found[name] = [",".join(sorted({*a, *b})) for a in within for b in _subsets(beside)]
    for name, fields in TURN_FIELDS.items():
        needed = [f for _, f in fields if f[0] != "["]
        found[name] = [",".join(sorted({*needed, *more})) for more in _subsets([f[1:-1] for _, f in fields if f[0] == "["])]
    return found


def field_paths(record: Column) -> Column:
    """Which of the field paths that layouts use a record has, sorted and joined by commas."""
    paths = {}
    for sets in _path_sets().values():
        paths |= dict.fromkeys(p for s in sets for p in s.split(","))

    def there(path: str) -> Column:
        items, _, field = path.partition("[].")
        if not field:
            return F.try_variant_get(record, f"$.{items}", "variant").isNotNull()
        listed = F.try_variant_get(record, f"$.{items}", "array<variant>")
        return F.exists(listed, lambda item: F.try_variant_get(item, f"$.{field}", "variant").isNotNull())

    return F.concat_ws(",", *[F.when(there(path), path) for path in sorted(paths)])


def _turn(role, text) -> Column:
    empty = lambda c: F.coalesce(c, F.lit(""))
    return F.struct(empty(role).alias("role"), empty(text).alias("text"))


def _listed_turns(record: Column, name: str) -> Column:
    items, role, text, beside, names = TURN_LISTS[name]
    found = F.try_variant_get(record, f"$.{items}", f"array<struct<`{role}`: string, `{text}`: string>>")

    def turn(item: Column) -> Column:
        ours = item[role]
        for theirs, known in names.items():
            ours = F.when(item[role] == theirs, known).otherwise(ours)
        return _turn(ours, item[text])

    found = F.transform(found, turn)
    if "system" not in beside:
        return found
    system = F.try_variant_get(record, "$.system", "string")
    return F.when(system.isNotNull(), F.concat(F.array(_turn(F.lit("system"), system)), found)).otherwise(found)


def _field_turns(record: Column, name: str) -> Column:
    """A turn for each role; fields of one role that follow each other share a turn, one blank line between."""
    turns = []
    for role, field in TURN_FIELDS[name]:
        text = F.try_variant_get(record, f"$.{field.strip('[]')}", "string")
        if turns and turns[-1][0] == role:
            turns[-1][1].append(text)
        else:
            turns.append((role, [text], field[0] != "["))
    made = []
    for role, texts, needed in turns:
        text = F.array_join(F.filter(F.array(*texts), lambda t: t != ""), "\n\n") if len(texts) > 1 else texts[0]
        turn = _turn(F.lit(role), text)
        made.append(turn if needed or len(texts) > 1 else F.when(text.isNotNull(), turn))
    return F.array_compact(F.array(*made))


def canonical_turns(record: Column) -> Column:
    """The layout of a chat record and its turns, as ``struct<layout, turns: array<struct<role, text>>>``.

    ``record`` is a variant, such as ``try_parse_json`` makes of a line of JSON. Missing
    and null roles and texts become empty ones; a text that is no string is written as JSON. For
    null, for anything but an object and for paths that no layout has, both fields are null.
    """
    paths, found = F.xxhash64(field_paths(record)), None
    for name, sets in _path_sets().items():
        turns = _listed_turns(record, name) if name in TURN_LISTS else _field_turns(record, name)
        case = F.struct(F.lit(name).alias("layout"), turns.cast(TURNS).alias("turns"))
        known = [F.xxhash64(F.lit(s)) for s in sets]
        found = F.when(paths.isin(known), case) if found is None else found.when(paths.isin(known), case)
    return found.otherwise(F.struct(F.lit(None).cast("string").alias("layout"), F.lit(None).cast(TURNS).alias("turns")))


def gathered_turns(rows: DataFrame, chat: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Make one record of each chat from a table with a row for each turn: ``(<chat>, record)``.

    Rows are put in the order of their turn number; those without one come first, and ties go by
    role, then by text. Repeated rows stay. Other columns are not read.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))))
    return rows.groupBy(chat).agg(turns.alias("turns")).select(chat, F.to_variant_object(F.struct("turns")).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turns: Column) -> Column:
    """Turns as pieces of training text, ``array<struct<text, learned>>``; joined together they are the whole text.

    Only the texts of assistant turns are marked as ``learned``: the loss counts there and
    nowhere else. Roles are written percent-encoded, which leaves plain names as they are.
    """
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    never = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), never),
        piece(escaped(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END), never),
    )))


def whole_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """Everything that the loss counts, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")


def turns_of(text: Column) -> Column:
    """Read the turns back from a whole training text."""
    parts = F.split(text, r"<\|im_end\|>\n")
    body = lambda part: F.substr(part, F.instr(part, "\n") + 1)
    role = lambda part: F.url_decode(F.substr(F.substring_index(part, "\n", 1), F.lit(len(START) + 1)))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(role(part).alias("role"), unescaped(body(part)).alias("text")))
