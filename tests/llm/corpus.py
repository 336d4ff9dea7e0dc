"""Synthetic test documents and reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Iterable
from contextlib import contextmanager

from tests.support import physical_plan, recorded_actions
from tillscope.llm.tables import SCHEMAS
from tillscope.session import create_local_dataframe


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def texts_table(spark, texts: Iterable[str | None]):
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def documents_table(spark, rows):
    """Build a documents DataFrame from (id, text, language, source) tuples, adding the text length."""
    return create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        SCHEMAS["documents"],
    )


def with_clashing_columns(df, *names: str):
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


@contextmanager
def built_in_functions_only():
    """Fail if any action in the block runs Python on the executors or uses a cross join."""
    plans = []
    with recorded_actions(lambda df: plans.append(physical_plan(df))):
        yield
    nodes = set(re.findall(r"^\(\d+\) (\w+)", "\n".join(plans), re.MULTILINE))
    assert nodes and not [
        node
        for node in nodes
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", node)
    ]
