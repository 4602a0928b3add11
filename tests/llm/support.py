"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import re

from pyspark.sql import DataFrame

from shoptrail.operators.lookup import create_dataframe
from tests.helpers import collect_dicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded\ttext\r\nwith\n\n\nblank lines \n",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "ÀÉÎ İstanbul ΟΔΟΣ ǅ ß ﬁ Ａ e\u0301 \u0301 \u212b",
    "汉字没有空格。한국어 👩‍👩‍👧 🙂🙂 \U0010ffff \ufffd",
    "nul\x00byte 12345 3.14 ½ ²",
    "It's we'LL they'd''s 'tis ?'t",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>",
    "echo " * 40,
    "same line\nsame line\n \n \nsame line \nsame line",
    "x" * 5000,
    " ".join(f"w{i % 9973}" for i in range(70_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark, texts) -> DataFrame:
    return create_dataframe(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted_dicts(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(collect_dicts(df), key=lambda row: row[key])


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}
