"""Text files, catalog tables, stored tables and scratch space. The damaged lines here are made up."""

from __future__ import annotations

from decimal import Decimal
from os.path import relpath
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import desc

from martworks.marts.birthdays import birthdays_by_month, register_people_table
from martworks.marts.ingest import ingest, ingest_name_lookups
from martworks.sources.catalog import register_stored_tables
from martworks.sources.delimited import (
    EXPORT_FILE,
    export_csv,
    read_headered,
    read_input,
)
from martworks.sources.files import require_no_path_overlap
from martworks.sources.schemas import Layout
from martworks.sources.scratch import materialized, get_shared_folder
from martworks.sources.table import Table
from tests.building import Stopped, day, create_df
from tests.comparing import assert_rows_equal, get_file_mtimes

NAME_ID_LAYOUT = Layout({"name": "string", "id": "bigint"})


def test_semicolon_fields_are_read_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1;10;30,5\n2;x;n/a\n3\n")
    (tmp_path / "b.csv").write_text('4;40;"1,5";surplus\r\n;;\r\n')
    expected = [
        (1, 10, Decimal("30.50")),
        (2, None, None),
        (3, None, None),
        (4, 40, Decimal("1.50")),
        (None,) * 3,
    ]
    assert_rows_equal(read_input(spark, "prices", str(tmp_path)), expected)


def test_tsv_reader_disables_quoting_and_keeps_empty_rows(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('1\t5\n2\tx\n3\n4\t\\N\n5\t6\t7\n"\t8\n\t\n')
    expected = [
        (1, 5),
        (2, None),
        (3, None),
        (4, None),
        (5, 6),
        (None, 8),
        (None, None),
    ]
    assert_rows_equal(read_input(spark, "city_map", str(tmp_path)), expected)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    names = [
        " padded ",
        'a;"b"',
        '"',
        '""',
        "back\\",
        "#hash",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\N",
        "x" * 30000,
    ]
    nonprinting_names = [
        "\ufeffmark",
        "nul\x00in",
        "\x00",
        "line\u2028break",
        "\t",
        " ",
    ]
    rows = [
        (name, row_id)
        for row_id, name in enumerate([*nonprinting_names, *names, "name", None])
    ]
    export_csv(create_df(spark, "name string, id bigint", rows), str(tmp_path), ["id"])
    assert_rows_equal(read_headered(spark, str(tmp_path), NAME_ID_LAYOUT), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "first", ["Upper\r\nTown", "Upper\rTown", "Upper\nTown", "\ufeffTown"]
)
def test_first_field_of_headerless_file_does_not_determine_line_separator(
    spark, tmp_path, first, line_end
):
    (tmp_path / "a.csv").write_bytes(
        line_end.join([f'"{first}";1', 'Brill;"2"', '"a\r\nb";3', ""]).encode()
    )
    assert_rows_equal(
        read_input(spark, "cities", str(tmp_path)),
        [(first, 1), ("Brill", 2), ("a\r\nb", 3)],
    )


def test_file_with_header_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;other;name\n1;x;Aston\n")
    assert_rows_equal(
        read_headered(spark, str(tmp_path), NAME_ID_LAYOUT), [("Aston", 1)]
    )


def test_export_overwrites_output_with_single_sorted_file(spark, tmp_path):
    export_csv(spark.range(9), str(tmp_path), ["id"])
    export_csv(spark.range(3, numPartitions=3), str(tmp_path), [desc("id")])
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == [EXPORT_FILE]
    assert (tmp_path / EXPORT_FILE).read_text() == "id\n2\n1\n0\n"


def test_failed_export_preserves_previous_file(spark, tmp_path):
    export_csv(spark.range(1), str(tmp_path), ["id"])
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id"),
            str(tmp_path),
            ["id"],
        )
    assert (tmp_path / EXPORT_FILE).read_text() == "id\n0\n"


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(ValueError, match="thesis.txt"):
        export_csv(spark.range(1), str(tmp_path), ["id"])
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    ("output", "source"),
    [
        ("{}/in", "{}/in/"),
        ("{}", "{}/in"),
        ("{}/in/mart", "{}/in"),
        ("file://{}/other/../in", "{}/in"),
        ("{}/link/mart", "{}/in"),
        ("{}/in/mart", "{}/i*"),
    ],
)
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output, source):
    (tmp_path / "in").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "in")
    require_no_path_overlap(spark, f"{tmp_path}/in2", [f"{tmp_path}/in"])
    with pytest.raises(ValueError, match="overlaps"):
        require_no_path_overlap(
            spark, output.format(tmp_path), [source.format(tmp_path)]
        )


def test_reingestion_overwrites_table(spark, tmp_path):
    source = tmp_path / "prices.csv"
    for text in ("1;1;1\n2;2;2\n", "3;3;0,125\n"):
        source.write_text(text)
        ingested_df = ingest(
            spark, name="prices", source=str(source), output=str(tmp_path / "typed")
        )
    assert_rows_equal(ingested_df, [(3, 3, Decimal("0.13"))])


def test_name_lookups_preserve_special_characters(spark, tmp_path):
    (tmp_path / "cities").write_text(
        ' Дон ;1\n"a;""b""";2\n;3\n"";\n', encoding="utf-8"
    )
    (tmp_path / "products").write_bytes(b'tea\\;7\r\n5" nail;8\r\n')
    paths = {name: str(tmp_path / name) for name in ("cities", "products", "output")}
    cities = [
        ("cities", 1, " Дон "),
        ("cities", 2, 'a;"b"'),
        ("cities", 3, None),
        ("cities", None, None),
    ]
    assert_rows_equal(
        ingest_name_lookups(spark, **paths),
        [*cities, ("products", 7, "tea\\"), ("products", 8, '5" nail')],
    )


def test_external_people_table_preserves_source_files(spark, tmp_path):
    people_dir = tmp_path / "the people's files"
    people_dir.mkdir()
    (people_dir / "a.tsv").write_text(
        f"{2**63 - 1}\t5\t-1\t02\t1\t2\t3\n2\t\t1.0\t\\N\t\t4\t\n3\t\t11016\n"
    )
    mtimes_before = get_file_mtimes(people_dir)
    kwargs = {
        "database": "network",
        "location": relpath(tmp_path / "a database"),
        "people": relpath(people_dir),
    }

    table_name = register_people_table(spark, **kwargs)
    assert_rows_equal(
        spark.table(table_name),
        [
            (2**63 - 1, 5, -1, 2, 1, 2, 3),
            (2, None, None, None, None, 4, None),
            (3, None, 11016, *(None,) * 4),
        ],
    )
    assert birthdays_by_month(spark, **kwargs).collect() == [(None, 1), (2, 1), (12, 1)]
    with pytest.raises(ValueError, match="already exists"):
        register_people_table(
            spark, **{**kwargs, "people": str(tmp_path / "elsewhere")}
        )

    spark.sql("DROP TABLE network.people_lines")
    spark.sql("DROP DATABASE network CASCADE")
    assert get_file_mtimes(people_dir) == mtimes_before


def test_interrupted_write_preserves_previous_table_version(
    spark, tmp_path, stop_before_commit
):
    table_dir = str(tmp_path / "numbers")
    Table(spark, table_dir).replace(spark.range(2), batch="first")
    stop_before_commit("numbers")
    with pytest.raises(Stopped):
        Table(spark, table_dir).replace(spark.range(5), batch="second")

    table = Table(spark, table_dir)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.has_batch("first") and not table.has_batch("second")
    assert len(table.unused_paths()) == 1


def test_registered_tables_expose_latest_commit_and_preserve_files(
    spark, tmp_path, stop_before_commit
):
    tables_dir = tmp_path / "stored tables"
    kwargs = {
        "tables": str(tables_dir),
        "database": "stored",
        "location": str(tmp_path / "database"),
    }
    Table(spark, str(tables_dir / "nothing"), sorted_by="id").replace(spark.range(0))
    Table(spark, str(tables_dir / "numbers")).replace(spark.range(2))
    assert register_stored_tables(spark, **kwargs) == [
        "`stored`.`nothing`",
        "`stored`.`numbers`",
    ]
    assert_rows_equal(
        spark.sql(
            "SELECT * FROM stored.numbers UNION ALL SELECT * FROM stored.nothing"
        ),
        [(0,), (1,)],
    )

    Table(spark, str(tables_dir / "numbers")).replace(spark.range(7, 9))
    stop_before_commit("numbers")
    with pytest.raises(Stopped):
        Table(spark, str(tables_dir / "numbers")).append(spark.range(5))
    (tables_dir / "numbers/torn.parquet").write_text("not Parquet")
    mtimes_before = get_file_mtimes(tables_dir)
    register_stored_tables(spark, **kwargs)
    assert_rows_equal(
        spark.newSession().sql("SELECT id FROM stored.numbers"), [(7,), (8,)]
    )

    spark.sql("DROP DATABASE stored CASCADE")
    assert get_file_mtimes(tables_dir) == mtimes_before
    with pytest.raises(ValueError, match="overlaps"):
        register_stored_tables(spark, **{**kwargs, "location": str(tmp_path)})


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        second_writer.append(spark.range(5))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(0,)])


def test_month_partitions_are_read_replaced_and_compacted(spark, tmp_path):
    def make_df(*timestamps):
        return create_df(
            spark, "at timestamp_ntz", [(timestamp,) for timestamp in timestamps]
        )

    table = Table(spark, str(tmp_path), by_month_of="at")
    table.append(make_df(day(1), day(40), None))
    table.append(make_df(day(2)))
    snapshot_df = table.read()
    table.replace(make_df(day(41)), months={202202})

    assert_rows_equal(snapshot_df, [(day(1),), (day(2),), (day(40),), (None,)])
    assert_rows_equal(table.read({202202, 0}), [(day(41),), (None,)])
    assert [Path(path).parent.name for path in table.unused_paths()] == [
        "_commits"
    ] * 2 + ["stored_month=202202"]
    table.compact()
    assert len(table.read().inputFiles()) == 3
    assert_rows_equal(table.read(), [(day(1),), (day(2),), (day(41),), (None,)])


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        (file,) = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert (
            file.is_relative_to(get_shared_folder(spark).removeprefix("file://"))
            and file.exists()
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
