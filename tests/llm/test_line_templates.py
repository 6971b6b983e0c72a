"""Test template removal on injected boilerplate and against a reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.support import (
    collect_id_text_pairs,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows
from tillworks.llm import line_templates
from tillworks.llm.line_templates import (
    TemplateTreeConfig,
    clean_documents,
    remove_template_lines,
)

NAMES = ("ada", "bora", "cem", "defne", "ege")


def reference_remove_template_lines(
    rows: list[tuple], config: TemplateTreeConfig
) -> list[tuple]:
    def mask_line(line: str) -> tuple:
        masked = tuple(
            "<*>" if re.search("[0-9@]|://", word) else word for word in words_of(line)
        )
        is_literal = len(masked) - masked.count("<*>") >= config.min_literal * len(
            masked
        )
        return masked if is_literal else (" ".join(words_of(line)),)

    def get_slots(tokens: tuple) -> list[tuple]:
        leaf = len(tokens), tokens[: config.leading_tokens]
        return [(leaf, *slot) for slot in enumerate(tokens)][config.leading_tokens :]

    masked_lines = {mask_line(line) for _, text in rows for line in text.split("\n")}
    support = Counter(slot for tokens in masked_lines for slot in get_slots(tokens))

    def get_template(line: str) -> tuple:
        slots = sorted(get_slots(mask_line(line)), key=support.get, reverse=True)
        cutoff_support = (
            support[slots[math.ceil(config.similarity * len(slots) - 1e-9) - 1]]
            if slots
            else 1
        )
        return (
            frozenset(slot for slot in slots if 2 * support[slot] > cutoff_support)
            if cutoff_support > 1
            else mask_line(line)
        )

    doc_ids_by_template = defaultdict(set)
    for doc_id, text in rows:
        for line in filter(words_of, text.split("\n")):
            doc_ids_by_template[get_template(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        return len(
            ids := doc_ids_by_template[get_template(line)]
        ) < config.min_documents or doc_id == min(ids)

    return [
        (n, "\n".join(line for line in text.split("\n") if should_keep(line, n)))
        for n, text in rows
    ]


def test_removes_template_lines_regardless_of_field_values(spark):
    bodies = [
        f"{generate_text(n, 30)}\n\n{n} 17 {n}.5\nI am {name}"
        for n, name in enumerate(NAMES)
    ]
    rows = [
        (n, f"Posted by {name} on 2024-03-0{n} in our forum\n{body}\n Page {n}  of 9\r")
        for n, (name, body) in enumerate(zip(NAMES, bodies, strict=True))
    ]
    cleaned_df = remove_template_lines(
        create_documents_df(spark, rows), TemplateTreeConfig(keep_first=False)
    )
    assert_same_rows(
        cleaned_df.collect(), [(n, body, 6, 2) for n, body in enumerate(bodies)]
    )


def test_overlapping_templates_in_skewed_leaf_match_reference(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(line_templates, "_TOKENS_IN_ONE_TASK", 200)
    monkeypatch.setattr(line_templates, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(5)
    base_lines = [generate_text(n, 8) for n in range(25)]

    def generate_line() -> str:
        variant = replace_random_words(
            rng.choice(base_lines), rng.randrange(40), rng.randrange(6)
        )
        return rng.choice(
            [
                f"see also {variant}",
                f"{rng.randrange(3)} {variant}",
                variant[:9],
                "",
                "1 2",
            ]
        )

    rows = [(n, "\n".join(generate_line() for _ in range(5))) for n in range(120)]
    rows += rows[:20]
    expected = reference_remove_template_lines(rows, TemplateTreeConfig())
    assert (
        20
        < sum(before != after for before, after in zip(rows, expected, strict=True))
        < 140
    )
    cleaned_df = remove_template_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned_df.collect(), expected)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    notice = "All rights reserved"
    rare_line = "only two documents say this"
    rows = [
        (1, f"{notice}\n{rare_line}\n{rare_line}\n{rare_line}"),
        (2, f"{rare_line}\n{notice}"),
        (3, f"{notice}\n "),
    ]
    cleaned_df = clean_documents(
        create_documents_df(
            spark, [*rows, (None, f"x\n{notice}"), *make_edge_case_rows()]
        )
    )
    assert_same_rows(
        collect_id_text_pairs(cleaned_df),
        [rows[0], (2, rare_line), (None, "x"), *make_edge_case_rows()],
    )


def test_long_line_shared_by_two_documents_is_kept_only_in_first(spark):
    long_line = generate_text("long", 51)
    short_line = generate_text("short", 50)
    unshared_line = generate_text("own", 70)
    rows = [
        (1, f"{long_line}\n{short_line}"),
        (2, f"{unshared_line}\n{short_line}\n{long_line}\n{unshared_line}"),
    ]
    cleaned_df = remove_template_lines(create_documents_df(spark, rows))
    assert_same_rows(
        cleaned_df.collect(),
        [
            (*rows[0], 2, 0),
            (2, f"{unshared_line}\n{short_line}\n{unshared_line}", 4, 1),
        ],
    )


def test_empty_input(spark):
    assert remove_template_lines(create_documents_df(spark, [])).collect() == []
