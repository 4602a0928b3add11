from shoptrail.llm.__main__ import main
from shoptrail.llm.queries import page_texts
from tests.helpers import to_sorted_tuples


def test_runs_named_query_and_writes_parquet(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    main(["page_texts", input_dir, str(tmp_path)])
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(
        page_texts(spark, input_dir)
    )
