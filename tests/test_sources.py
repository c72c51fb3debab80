"""Tests for readers and writers: lossless round trips and failure recovery."""

import re
from pathlib import Path
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_rows
from varietal.functions.terms import STATEMENT_SCHEMA
from varietal.session import object_store_settings
from varietal.sources import csv_files, folders, rdf_xml
from varietal.sources.keyed_table import KeyedTable
from varietal.sources.photo_files import read_photos
from varietal.sources.tables import create_local_table

# Synthetic strings covering whitespace, quoting, escaping and Unicode edge cases.
WHITESPACE_EDGE_CASES = [" a ", " ", "\t\n", "a\nb", "a\r\nb", "x\r"]
WHITESPACE_EDGE_CASES += ['q"x', '\\"', "a,b", "<&>]]>", "珈琲😀", "null"]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, text) for text in WHITESPACE_EDGE_CASES] + [(None, None)]
    csv_files.write_csv(
        create_local_table(spark, rows, "a string, b string"), str(tmp_path / "csv")
    )
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "csv")), rows)


def test_work_folder_is_under_checkpoint_dir(spark):
    assert folders.new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_object_store_settings_are_read_from_environment():
    assert object_store_settings({}) == {}
    # Dummy endpoint URL.
    settings = object_store_settings({"AWS_ENDPOINT_URL": "http://store.example:9000"})
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], snapshot_every=2)
    assert table.read().isEmpty()
    expected_states, state = [], {}
    for batch in [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {None: 4}, {"c": 5}]:
        table.upsert(create_local_table(spark, batch.items(), schema))
        expected_states.append(state := state | batch)
    for version, expected in enumerate(expected_states):
        assert_same_rows(table.read(version), expected.items())
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {"3", "4"}
    assert_same_rows(
        table.read(matching=create_local_table(spark, [("b",)], "k string")), [("b", 2)]
    )


@pytest.mark.parametrize(
    ("key", "expected"), [((), [("a", 3), ("a", 1), ("a", 2)]), (("k",), [("a", 3)])]
)
def test_snapshots_keep_all_appended_rows_or_latest_per_key(
    spark, tmp_path, key, expected
):
    table = KeyedTable(
        spark, str(tmp_path), "k string, v int", key, ["v"], snapshot_every=2
    )
    for value in (3, 1, 2):
        table.upsert(create_local_table(spark, [("a", value)], table.schema))
    assert_same_rows(table.read(), expected)


def test_keyed_table_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, v int", ["id"])
    table.upsert(spark.range(2).withColumn("v", lit(0)), 0)
    with pytest.raises(Exception, match="stopped midway"):
        failing_expr = expr("if(id < 8, 1, raise_error('stopped midway'))")
        table.upsert(spark.range(9).withColumn("v", failing_expr), 1)
    assert_same_rows(table.read(), [(0, 0), (1, 0)])
    for value in (2, 3):
        table.upsert(spark.range(1).withColumn("v", lit(value)), 1)
    assert_same_rows(table.read(), [(0, 2), (1, 0)])


def edge_case_statements():
    texts = [
        *WHITESPACE_EDGE_CASES,
        "",
        "+120",
        "di:a",
        "\x00\x01\x0b",
        "\u2028",
        "\u3000",
        "\x85",
    ]
    kinds = ("literal", "iri")
    rows = [("di:a", "di:name", kind, text, "", "") for text in texts for kind in kinds]
    rows += [(text, "rdf:type", "iri", "owl:Thing", "", "") for text in texts]
    full_iri = "http://dbpedia.org/resource/Full"
    return rows + [
        ("di:a", "di:name", "literal", " ", "", "en"),
        ("di:a", "di:revenue", "literal", "9.1E8", "xsd:double", ""),
        ("di:a", "di:revenue", "literal", "", "unit:crown", ""),
        ("di:a", "di:revenue", "literal", "\ufdd0", full_iri, "\x01"),
        ("di:a", "di:near", "blank node", "b0", "", ""),
        (full_iri, "new:link", "iri", full_iri, "", ""),
        ("di:b", "https://vocabulary.example/no name", "literal", "x", "", ""),
        ("di:b", "di:Name", "literal", "differs from di:name only in case", "", ""),
        ("di:b", "owl:NamedIndividual", "literal", "x", "", ""),
    ]


def test_rdf_xml_round_trip_is_lossless(spark, tmp_path):
    rows = edge_case_statements()
    output_dir = str(tmp_path / "graph")
    rdf_xml.write_rdf_xml(
        create_local_table(spark, rows + rows, STATEMENT_SCHEMA), output_dir
    )
    assert_same_rows(rdf_xml.read_rdf_xml(spark, output_dir), rows)


def test_rdf_xml_is_well_formed_and_splits_only_oversized_subjects(spark, tmp_path):
    rows = [("di:hot", "di:n", "literal", str(i), "", "") for i in range(100)]
    rows += [("wd:Q1", p, "iri", "di:hot", "", "") for p in ("owl:sameAs", "di:near")]
    graph_df = create_local_table(spark, rows, STATEMENT_SCHEMA)
    rdf_xml.write_rdf_xml(graph_df, str(tmp_path / "graph"), max_children=25)
    roots = [
        ElementTree.parse(path).getroot() for path in tmp_path.glob("graph/part-*")
    ]
    subjects = [
        node.get(f"{{{rdf_xml.NAMESPACES['rdf']}}}about")
        for root in roots
        for node in root
    ]
    assert (
        sorted(re.split("[#/]", subject)[-1] for subject in subjects)
        == ["Q1"] + ["hot"] * 4
    )
    assert "http://www.wikidata.org/entity/Q1" in subjects
    assert_same_rows(rdf_xml.read_rdf_xml(spark, str(tmp_path / "graph")), rows)


def test_rdf_xml_reads_individuals_from_handwritten_file(spark, tmp_path):
    (tmp_path / "shop.owl").write_text("""<?xml version="1.0"?>
        <rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="urn:shop#"
                 xmlns:owl="http://www.w3.org/2002/07/owl#" xmlns:di="urn:shop#">
            <owl:Class rdf:about="urn:shop#brewery"><CompanyName>Not asked</CompanyName></owl:Class>
            <!-- a comment -->
            <owl:NamedIndividual rdf:about="urn:shop#A&amp;B">
                <rdf:type rdf:resource="urn:shop#brewery"/>
                <di:companyName xml:lang="en">A &amp; B</di:companyName>
                <companyName>Without a prefix</companyName>
            </owl:NamedIndividual>
            <owl:NamedIndividual rdf:about="urn:shop#silent"/>
        </rdf:RDF>""")
    graph_df = rdf_xml.read_rdf_xml(
        spark, str(tmp_path), namespaces={"di": "urn:shop#"}
    )
    expected = [
        ("di:A&B", "rdf:type", "iri", "di:brewery", "", ""),
        ("di:A&B", "di:companyName", "literal", "A & B", "", "en"),
        ("di:A&B", "di:companyName", "literal", "Without a prefix", "", ""),
    ]
    assert_same_rows(graph_df, expected)


def test_read_photos_filters_by_pattern_and_decodes(spark, tmp_path):
    pixels = bytes([0, 10, 255, 128, 13, 200])
    content = (
        b"P7\nWIDTH 2\nHEIGHT 1\nDEPTH 3\nMAXVAL 255\nTUPLTYPE RGB\nENDHDR\n" + pixels
    )
    photo_dir = tmp_path / "photos"
    photo_dir.mkdir()
    for name, data in {
        "a b%.jpg": content,
        "other.png": content,
        "junk.jpg": b"\xff\xd8",
    }.items():
        (photo_dir / name).write_bytes(data)
    expected = [
        ("photos/a b%.jpg", 1, 2, 3, pixels),
        ("photos/junk.jpg", None, None, None, None),
    ]
    assert_same_rows(read_photos(spark, str(photo_dir)), expected)


def test_read_photos_handles_hidden_nested_and_special_character_paths(spark, tmp_path):
    names = [
        "_DSC0001.jpg",
        ".b.jpg",
        "sub/c.jpg",
        "2024-01-01T12:30.jpg",
        "_raw/d.jpg",
        "e.jpg",
    ]
    photo_dir = tmp_path / "my photos"
    for i, name in enumerate([*names, "_other.png"]):
        (photo_dir / name).parent.mkdir(parents=True, exist_ok=True)
        header = b"P7\nWIDTH 1\nHEIGHT 1\nDEPTH 1\nMAXVAL 255\nENDHDR\n"
        (photo_dir / name).write_bytes(header + bytes([i]))
    expected = [
        (f"my photos/{name}", 1, 1, 1, bytes([n])) for n, name in enumerate(names)
    ]
    assert_same_rows(read_photos(spark, str(photo_dir)), expected)


def test_csv_files_are_split_unless_multiline(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    plain_rows = [(str(n), 'x, "y"') for n in range(500)]
    multiline_rows = [("z", "a\nb")] * 500
    (tmp_path / "plain.csv").write_text(
        "a,b\n" + "".join(f'{n},"x, ""y"""\n' for n, _ in plain_rows)
    )
    plain_df = csv_files.read_csv(spark, str(tmp_path))
    assert plain_df.rdd.getNumPartitions() > 4
    assert_same_rows(plain_df, plain_rows)
    (tmp_path / "bro ken.csv").write_text("a,b\n" + 'z,"a\nb"\n' * 500)
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path)), plain_rows + multiline_rows
    )


def test_rdf_xml_handles_many_distinct_properties(spark, tmp_path):
    rows = [
        (f"di:s{n % 3}", f"di:p{n}", "literal", str(n), "", "") for n in range(2001)
    ]
    rdf_xml.write_rdf_xml(
        create_local_table(spark, rows, STATEMENT_SCHEMA), str(tmp_path / "graph")
    )
    assert_same_rows(rdf_xml.read_rdf_xml(spark, str(tmp_path / "graph")), rows)


def test_scratch_tables_are_cleaned_up_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(ZeroDivisionError), folders.scratch_tables(
        spark, "fleeting"
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("fleeting-*")
        )
        raise ZeroDivisionError
    assert not list(checkpoint_dir.glob("fleeting-*"))


def test_save_result_cleans_up_intermediate_data(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = folders.save_result_and_clean_up(
        spark,
        lambda: folders.materialize(spark.range(3), "step"),
        str(tmp_path / "result"),
    )
    assert result_df.count() == 3 and set(checkpoint_dir.iterdir()) == paths_before
    assert Path(folders.new_work_folder(spark, "later")).parent == checkpoint_dir
