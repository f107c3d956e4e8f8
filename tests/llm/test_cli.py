import pytest
from pyspark.errors import AnalysisException

from orderloom.llm.cli import main
from tests.llm.support import collect_by_doc_id, create_docs_df


def test_writes_report_and_fails_if_output_exists(spark, tmp_path, capsys):
    docs_df = create_docs_df(spark, {1: "a\nb\nc", 2: "a\nb\nc", 3: None})
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "report")
    path_args = ["--data", str(tmp_path), "--output", output_path]

    main(["repeated_line_removal", *path_args])
    assert capsys.readouterr().out == "rows=3\n"
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["secret_findings", *path_args])
    assert collect_by_doc_id(spark.read.parquet(output_path), "text") == {
        1: ("a\nb\nc",),
        2: ("",),
        3: ("",),
    }
