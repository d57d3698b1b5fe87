"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark detects each turn's fault and splits conversations into pages. Only a one-letter code per turn
is passed to :mod:`furrow.llm.alignment`; the resulting edits are applied to the texts in the JVM.

The pages of a long conversation are aligned independently for every pair of grammar states. The
results are merged bottom-up in a tree, and the optimal state path is propagated back down. The
repair therefore matches a single alignment of the whole conversation, regardless of page size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from furrow.llm.alignment import (
    DOOMED,
    END,
    START,
    StateTransition,
    EditCosts,
    find_best_alignment,
    chain_transitions,
    compute_transitions,
)
from furrow.llm.columns import let, sanitize_text
from furrow.llm.paging import PAGE_COLUMNS, split_into_pages
from furrow.operators.columns import with_column_computed_once
from furrow.operators.joins import join_salted
from furrow.operators.scans import scan_before
from furrow.runtime import (
    materialize,
    materialize_with_aggregate,
    get_shuffle_partitions,
)

# Turns per page, and the fan-in of the merge tree. This value does not affect the result.
PAGE_TURNS = 32
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
_TRANSITIONS_SCHEMA = "array<struct<before string, after string, cost long>>"
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost long, steps array<struct<edit string, place int, role string>>>"
)


def _apply_cached_udf(
    function: Callable, dtype: str, *arguments: Column | str
) -> Column:
    """Apply ``function`` to a few small columns as an Arrow UDF.

    Most pages share a shape, so results are cached per batch unless the first column is nested.
    """
    return_type = DataType.fromDDL(dtype)

    def apply(*columns: pa.Array) -> pa.Array:
        compute = function if pa.types.is_nested(columns[0].type) else cache(function)
        results = map(compute, *(column.to_pylist() for column in columns))
        return pa.array(list(results), to_arrow_type(return_type))

    return arrow_udf(apply, return_type)(*arguments)


def _build_edit_script(
    shape: str, states: str, costs: EditCosts
) -> tuple[int, list[tuple]]:
    """Return a page's repair cost and its edits, each with its turn index and new role, if any."""
    cost, edit_codes, target = find_best_alignment(shape, *states, costs)
    turn_indices = count()
    initials = iter(target)
    steps = []
    for edit in edit_codes:
        turn_index = None if edit == "I" else next(turn_indices)
        initial = None if edit == "D" else next(initials)
        steps.append((edit, turn_index, _ROLES[initial] if edit in "IR" else None))
    return cost, steps


def _chain_page_transitions(pages: list) -> dict[StateTransition, str]:
    return chain_transitions(
        [[StateTransition(**fields) for fields in page] for page in pages]
    )


def _best_state_path(pages: list, ends: str) -> list[str]:
    """Return each page's entry and exit states on the optimal path between the two ``ends``."""
    (states,) = (
        path
        for path in _chain_page_transitions(pages).values()
        if path[0] + path[-1] == ends
    )
    return [states[page : page + 2] for page in range(len(pages))]


def _resolve_states(pages: DataFrame, fan_in: int) -> DataFrame:
    """Resolve each page's optimal entry and exit ``states`` from its transitions (``crossings``)."""
    parent_exprs = [
        f"page div {fan_in} AS page",
        f"(n_pages - 1) div {fan_in} + 1 AS n_pages",
    ]
    nodes, max_nodes = materialize_with_aggregate(
        pages.selectExpr("key", "struct(page, crossings) AS child", *parent_exprs)
        .groupBy(*PAGE_COLUMNS)
        .agg(sort_array(collect_list("child"))["crossings"].alias("children")),
        F.max("n_pages"),
    )
    if max_nodes > 1:
        transitions = _apply_cached_udf(
            lambda children: list(_chain_page_transitions(children)),
            _TRANSITIONS_SCHEMA,
            "children",
        )
        node_states = _resolve_states(
            nodes.select(*PAGE_COLUMNS, transitions.alias("crossings")), fan_in
        )
        nodes = nodes.join(node_states, ["key", "page"])
    else:
        nodes = nodes.withColumn("states", lit(START + END))
    state_path = _apply_cached_udf(
        _best_state_path, "array<string>", "children", "states"
    )
    child_states = nodes.select(
        "key", "page", posexplode(state_path).alias("child", "states")
    )
    return child_states.selectExpr("key", f"page * {fan_in} + child AS page", "states")


def _flag_cross_page_duplicates(rows: DataFrame) -> DataFrame:
    """Add an ``echo`` flag for turns whose role and text already appear on an earlier page."""
    digest = unhex(sha2("turn.text", 256)).alias("digest")
    keyed = rows.withColumn("saying", struct("key", "turn.role", digest))
    occurrences = keyed.groupBy("saying").agg(
        F.min("page").alias("first"),
        F.max("page").alias("last"),
        F.count("*").alias("times"),
    )
    duplicates = materialize(occurrences.filter("first < last"))
    joined = join_salted(keyed, duplicates, "saying", "times", "page", "left")
    return joined.selectExpr(*rows.columns, "(first < page) IS true AS echo")


def _diagnose_pages(rows: DataFrame) -> DataFrame:
    """Return each page's ``shape`` and sorted ``turns``, each with its first matching ``fault``."""

    def with_fault(dedup_keys: Column, turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(_WHITE_SPACE)), lit(1))
        is_duplicate = turn["echo"] | (
            array_position(dedup_keys, dedup_keys[index]) <= index
        )
        fault = when(last_char == "", "blank").when(is_duplicate, "duplicate")
        return turn.withField("fault", fault.when(~last_char.isin(*".!?"), "truncated"))

    def encode_turn(turn: Column) -> Column:
        initial = _role_initial(turn["role"])
        fault = turn["fault"]
        code = when(fault.isNull(), initial).when(fault == "truncated", upper(initial))
        return code.otherwise(DOOMED)

    turns = sort_array(collect_list(col("turn").withField("echo", col("echo"))))
    dedup_keys = transform("turns", lambda turn: struct(turn["text"], turn["role"]))
    diagnosed_turns = let(
        dedup_keys, lambda keys: transform("turns", lambda t, i: with_fault(keys, t, i))
    )
    pages = (
        rows.groupBy(*PAGE_COLUMNS)
        .agg(turns.alias("turns"))
        .withColumn("turns", diagnosed_turns)
    )
    return with_column_computed_once(
        pages, "shape", concat_ws("", transform("turns", encode_turn))
    )


def _role_initial(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("x")


def _apply_edit(step: Column) -> Column:
    turn = get("turns", step["place"])
    return struct(
        step["edit"].alias("edit"),
        turn["number"].alias("turn"),
        turn["fault"].alias("fault"),
        turn["role"].alias("old_role"),
        coalesce(step["role"], turn["role"]).alias("role"),
        coalesce(turn["text"], lit("")).alias("text"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_turns: int = PAGE_TURNS
) -> DataFrame:
    """Compute the minimum-cost repair for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``page``, with ``n_pages``, the page's ``cost`` and its
    ordered ``edits``. An ``edit`` is K (keep), R (reassign the role), D (delete) or I (insert an
    empty turn). Each records the input ``turn``, ``fault`` and ``old_role``, and the output
    ``role`` and ``text``. Cost ties are broken by the lexicographic order of the edit codes. Roles
    are identified by their first letter.

    A turn's fault is the first that applies: ``blank``, ``duplicate`` of an earlier role and text,
    or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. The first two are always deleted.

    A null role or text is treated as empty, and long texts are not truncated. Null turn numbers
    sort first and ties are ordered by role and text, so a repeated row counts as a duplicate. Null
    is a valid ``conv_id``. Other columns are ignored, and empty input produces no rows.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError(
            "no cost may be negative, and an insertion must cost something"
        )
    turn = struct(
        col("turn").cast("long").alias("number"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    rows = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    single_page, multi_page = split_into_pages(rows, page_turns)
    pages = _diagnose_pages(single_page.withColumn("echo", lit(False)))
    pages = pages.withColumn("states", lit(START + END))
    if multi_page is not None:
        multi_page = materialize(
            _diagnose_pages(_flag_cross_page_duplicates(multi_page))
        )
        boundary_flags = expr("page = 0"), expr("page = n_pages - 1")
        transitions = _apply_cached_udf(
            partial(compute_transitions, costs=costs),
            _TRANSITIONS_SCHEMA,
            "shape",
            *boundary_flags,
        )
        shapes = multi_page.select(*PAGE_COLUMNS, "shape").repartition(
            get_shuffle_partitions(turns.sparkSession), *PAGE_COLUMNS
        )
        states = _resolve_states(
            shapes.withColumn("crossings", transitions), max(page_turns, 2)
        )
        pages = pages.unionByName(multi_page.join(materialize(states), ["key", "page"]))

    script = _apply_cached_udf(
        partial(_build_edit_script, costs=costs), _EDIT_SCRIPT_SCHEMA, "shape", "states"
    )
    return pages.withColumn("script", script).select(
        *("key.conv_id", "page", "n_pages", "script.cost"),
        transform("script.steps", _apply_edit).alias("edits"),
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != "D")


def repaired_turns(pages: DataFrame) -> DataFrame:
    """Return the repaired turns, numbered consecutively from 0 within each conversation.

    Offsets in multi-page conversations come from a prefix sum over the page sizes only.
    """
    pages = pages.withColumns({"key": struct("conv_id"), "kept": _non_delete_edits()})
    sizes = materialize(
        pages.filter("n_pages > 1").selectExpr("key", "page", "size(kept) AS size")
    )
    offsets = scan_before(
        sizes, "size", lambda a, b: a + b, expr("0L"), ["page"], ["key"]
    )
    with_offsets = pages.join(materialize(offsets), ["key", "page"], "left")
    return with_offsets.select("conv_id", "before", posexplode("kept")).selectExpr(
        "conv_id", "nvl(before, 0) + pos AS turn", "col.role", "col.text"
    )


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each key's newline-joined texts, streaming one page at a time."""
    rows = (
        (key, text)
        for batch in batches
        for key, text in zip(batch["key"], batch["text"])
    )
    for _, pages in groupby(rows, key=lambda row: row[0].as_py()):
        digest = hashlib.sha256()
        for index, (key, text) in enumerate(pages):
            digest.update(b"\n" if index else b"")
            digest.update(text.as_buffer())
        yield pa.record_batch(
            {"key": pa.repeat(key, 1), "streamed": [digest.hexdigest()]}
        )


def summarize_repairs(pages: DataFrame) -> DataFrame:
    """Return fault counts, the repair ``cost``, an ``audit`` string and a digest per ``conv_id``.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, and ``illegal`` counts
    invalid role transitions between adjacent turns. ``audit`` concatenates all edit codes.
    ``repaired_sha256`` hashes the ``role:text`` lines. A conversation's row holds two bytes per
    turn; long conversations are hashed incrementally, so their full text is never held in memory.
    """

    def format_line(edit: Column) -> Column:
        return concat(edit["role"], lit(":"), edit["text"])

    def count_fault(fault: str) -> Column:
        return F.sum(size(F.filter("edits.fault", lambda value: value == fault))).alias(
            fault
        )

    pages = pages.withColumns(
        {
            "key": struct("conv_id"),
            "text": concat_ws("\n", transform(_non_delete_edits(), format_line)),
            "numbers": array_distinct(array_compact("edits.turn")),
            "audit": concat_ws("", "edits.edit"),
            "initials": concat_ws(
                "", transform(array_compact("edits.old_role"), _role_initial)
            ),
        }
    )
    stats = pages.groupBy("key").agg(
        *map(count_fault, FAULTS),
        F.sum("cost").alias("cost"),
        expr("max(IF(n_pages = 1, sha2(text, 256), NULL)) AS digest"),
        expr("sum(size(numbers)) AS distinct_by_page"),
        expr("""sort_array(collect_list(struct(
                page, audit, initials, array_min(numbers) AS least, array_max(numbers) AS greatest
            ))) AS parts"""),
    )
    texts = pages.filter("n_pages > 1 AND text != ''").select("key", "page", "text")
    digest_schema = texts.selectExpr("key", "text AS streamed").schema
    sorted_texts = texts.repartition("key").sortWithinPartitions("key", "page")
    boundary_overlap_count = (
        "size(filter(parts, (p, i) -> p.least = get(parts, i - 1).greatest))"
    )
    span = "array_max(parts.greatest) - array_min(parts.least) + 1"
    valid_transition_count = "regexp_count(initials, '[sa](?=u)|u(?=a)')"
    return (
        stats.join(sorted_texts.mapInArrow(_digest_pages, digest_schema), "key", "left")
        .withColumn("initials", concat_ws("", "parts.initials"))
        .selectExpr(
            "key.conv_id",
            f"nvl({span} - distinct_by_page + {boundary_overlap_count}, 0) AS gaps",
            *FAULTS,
            f"bigint(length(initials) - 1 - {valid_transition_count}) AS illegal",
            "cost",
            "concat_ws('', parts.audit) AS audit",
            "coalesce(digest, streamed, sha2('', 256)) AS repaired_sha256",
        )
    )
