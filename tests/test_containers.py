"""Tests for extracts in zip, tar and xz containers. All files are synthetic and some are deliberately corrupt."""

import bz2
import gzip
import hashlib
import io
import lzma
import random
import tarfile
import zipfile
from datetime import date

import pytest

from pricelever import cli
from pricelever.plans import fitting, preparation
from pricelever.sources import extracts
from pricelever.sources.fingerprints import combine_digests, compute_source_digest
from pricelever.sources.release import ReleaseStore
from pricelever.streaming.jobs import ingest_extracts
from pricelever.streaming.runner import read_batches
from tests.comparison import assert_same_rows
from tests.test_extracts import CSV_HEADER, write_files, make_numbered_csv

SINGLE_RECORD_CSV = CSV_HEADER + b"lens,1,2\n"
MULTILINE_CSV = (
    CSV_HEADER + b'"two\nlines",1,64\n"two\nlines",2,16\n"two\nlines",4,4\n' * 100
)


def make_zip(*members, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tar(*members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def collect_with_relative_paths(df, base_dir):
    return [
        (row[0].removeprefix(f"file:{base_dir}/"), *row[1:]) for row in df.collect()
    ]


@pytest.mark.parametrize("whole_bytes", [20, 2**25])
def test_reads_each_member_as_a_file_with_its_own_header(
    spark, with_options, tmp_path, whole_bytes
):
    with_options({extracts.WHOLE_FILE_OPTION: str(whole_bytes)})
    members = [("./a.csv", b"id,product,price,demand\nx,lens,1,2\n")]
    members += [("é 100%+.csv", b"demand,price,product\n2,1,lens")]
    non_data_members = [
        ("sub/", b""),
        ("__MACOSX/._a.csv", SINGLE_RECORD_CSV),
        (".hidden", SINGLE_RECORD_CSV),
        ("none.csv", b""),
        ("notes.txt", b"Hello"),
    ]
    contents = {
        "a.zip": make_zip(*members, *non_data_members),
        "b.tar": make_tar(*members),
        "c.tar.gz": gzip.compress(make_tar(*members)),
        "d.tgz": gzip.compress(make_tar(*members)),
        "e.tar.bz2": bz2.compress(make_tar(*members)),
        "f.tar.xz": lzma.compress(make_tar(*members)),
    }
    expected = [
        f"{name}!/{member}" for name in contents for member in ("a.csv", "é 100%+.csv")
    ]
    contents |= {
        "g.csv.xz": lzma.compress(SINGLE_RECORD_CSV),
        "h.tar": make_tar(
            ("x/a.csv.gz", gzip.compress(SINGLE_RECORD_CSV)),
            ("b.zip", make_zip(("zip", SINGLE_RECORD_CSV))),
            *[("c.csv", SINGLE_RECORD_CSV)] * 2,
        ),
        "i.csv": SINGLE_RECORD_CSV,
    }
    expected += [
        "g.csv.xz",
        "h.tar!/x/a.csv.gz",
        "h.tar!/b.zip!/zip",
        "h.tar!/c.csv",
        "h.tar!/c.csv~",
        "i.csv",
    ]
    empty_containers = {"no members.zip": make_zip(), "no bytes.zip": b""}
    records = extracts.read_extracts(
        spark, write_files(tmp_path, contents | empty_containers)
    )
    actual = collect_with_relative_paths(
        extracts.get_accepted_records(records), tmp_path
    )
    assert_same_rows(actual, [(name, "lens", None, "1", "2") for name in expected])
    expected_rejections = [
        ("a.zip!/notes.txt", "bad_header"),
        *[(name, "empty") for name in ("a.zip!/none.csv", *empty_containers)],
    ]
    assert_same_rows(
        collect_with_relative_paths(
            extracts.get_rejections(records).select("file", "reason"), tmp_path
        ),
        expected_rejections,
    )


@pytest.mark.parametrize("piece_bytes", [5, 64])
def test_randomly_quoted_csv_parses_identically_from_container(
    spark, with_options, tmp_path, piece_bytes
):
    rng, contents = random.Random(piece_bytes), {}
    for index in range(80):
        header = rng.choice(["", "\ufeff", "\n\r\n", "\n" * 70])
        header += rng.choice(
            ['"product",price,demand', "demand,price,product"]
        ) + rng.choice(",\n")
        tokens = ['"', '""', ",", ',"', "\n", "\r\n", "\r", "a", "é", "\n\ufeff"]
        contents[f"{index}.csv"] = (
            header + "".join(rng.choices(tokens, k=rng.randrange(200)))
        ).encode()

    def read_records(input_dir):
        records = extracts.read_extracts(spark, input_dir)
        return records.selectExpr(
            "substring_index(file, '/', -1)", *records.columns[1:]
        ).collect()

    expected = read_records(write_files(tmp_path / "loose", contents))
    with_options({extracts.WHOLE_FILE_OPTION: str(piece_bytes)})
    assert_same_rows(
        read_records(
            write_files(tmp_path / "packed", {"all.zip": make_zip(*contents.items())})
        ),
        expected,
    )


def test_large_member_is_parsed_by_multiple_tasks(spark, as_on_a_cluster, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.zip": make_zip(("a.csv", make_numbered_csv(6000)))}
    )
    accepted_df = extracts.get_accepted_records(
        extracts.read_extracts(spark, input_dir)
    ).selectExpr("*", "spark_partition_id() AS task")
    rows = accepted_df.collect()
    assert sorted(int(row.price) for row in rows) == list(range(6000))
    assert {len(row.product) for row in rows} == {33} and len(
        {row.task for row in rows}
    ) > 3


def make_tar_with_dangling_link():
    entry = tarfile.TarInfo("a.csv")
    entry.type, entry.linkname = tarfile.LNKTYPE, "absent.csv"
    return entry.tobuf() + make_tar()


CORRUPT_CONTAINERS = {
    "member beyond the end.zip": make_zip(("a.csv", SINGLE_RECORD_CSV)).replace(
        b"\0\0\0\0a.csvPK", b"\0\0\1\0a.csvPK"
    ),
    "dangling link.tar": make_tar_with_dangling_link(),
    "cut off.zip": make_zip(("a.csv", MULTILINE_CSV))[:-30],
    "altered.zip": make_zip(
        ("a.csv", SINGLE_RECORD_CSV),
        ("b.csv", MULTILINE_CSV),
        method=zipfile.ZIP_STORED,
    ).replace(b",64", b",65"),
    "plain.zip": CSV_HEADER,
    "cut between members.tar": make_tar(
        ("a.csv", SINGLE_RECORD_CSV), ("b.csv", SINGLE_RECORD_CSV)
    )[:1024],
    "cut in a member.tar": make_tar(("a.csv", MULTILINE_CSV))[:2000],
    "altered header.tar": make_tar(
        ("a.csv", SINGLE_RECORD_CSV), ("b.csv", SINGLE_RECORD_CSV)
    ).replace(b"b.csv", b"c.csv"),
    "no checksum.tar.gz": gzip.compress(make_tar(("a.csv", SINGLE_RECORD_CSV)))[:-8],
    "plain.tar.bz2": CSV_HEADER,
    "cut off.csv.xz": lzma.compress(MULTILINE_CSV)[:-10],
}


def test_corrupt_container_fails_fit_before_writing_output(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"good.csv": MULTILINE_CSV, "altered.zip": CORRUPT_CONTAINERS["altered.zip"]},
    )
    with pytest.raises(extracts.DamagedExtractError, match="altered.zip"):
        fitting.fit_extracts(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("whole_bytes", [20, 2**25])
def test_stream_rejects_entire_corrupt_container(
    spark, with_options, tmp_path, whole_bytes
):
    with_options({extracts.WHOLE_FILE_OPTION: str(whole_bytes)})
    input_dir = write_files(
        tmp_path / "in",
        CORRUPT_CONTAINERS | {"good.zip": make_zip(("a.csv", SINGLE_RECORD_CSV))},
    )
    panel = ingest_extracts(spark, input_dir, str(tmp_path / "out"))
    assert collect_with_relative_paths(panel, input_dir) == [
        ("good.zip!/a.csv", "lens", None, 1.0, 2.0)
    ]
    rejected_df = read_batches(
        spark, str(tmp_path / "out" / "rejected"), "file STRING, reason STRING"
    )
    assert_same_rows(
        collect_with_relative_paths(rejected_df, input_dir),
        [(name, "damaged") for name in CORRUPT_CONTAINERS],
    )


def test_zipping_inputs_preserves_fit_and_digest(spark, as_on_a_cluster, tmp_path):
    contents = {
        "a.csv": MULTILINE_CSV,
        "b.csv": SINGLE_RECORD_CSV,
        "c.csv": b"",
        "d.csv": MULTILINE_CSV + b"\n",
    }
    zip_bytes = make_zip(*list(contents.items())[:3], method=zipfile.ZIP_STORED)
    write_files(
        tmp_path / "packed",
        {"2024-01/all.zip": zip_bytes, "2024-02/d.csv": contents["d.csv"]},
    )
    # Use a ViewFS mount, which is only accessible through Hadoop.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.depot.link./in", tmp_path.as_uri()
    )
    report = fitting.fit_extracts(
        spark, "viewfs://depot/in/packed", str(tmp_path / "out"), nested=True
    )
    assert report == fitting.FitReport(1, 0, 601, 600, 1, 1)
    release = ReleaseStore(spark, str(tmp_path / "out")).current()
    assert_same_rows(
        release.estimates().select("product", "elasticity"), [("two\nlines", -2.0)]
    )
    assert combine_digests(release.inputs()).first()[0] == compute_source_digest(
        spark, write_files(tmp_path / "loose", contents)
    )


def test_members_inherit_delivery_month_from_container(spark, tmp_path):
    contents = {
        "2024-01/a.zip": make_zip(("2023-12/b.csv", SINGLE_RECORD_CSV)),
        "2024-02/c.csv.xz": lzma.compress(SINGLE_RECORD_CSV),
    }
    loaded_df = preparation.load_archive(spark, write_files(tmp_path, contents)).select(
        "file", "delivered_month", "compression"
    )
    assert_same_rows(
        loaded_df,
        [
            ("a.zip!/2023-12/b.csv", date(2024, 1, 1), "zip"),
            ("c.csv.xz", date(2024, 2, 1), "xz"),
        ],
    )


def test_exceeding_max_rejected_files_keeps_previous_release(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"north/a.zip": make_zip(("a.csv", MULTILINE_CSV), ("b.csv", b""))},
    )
    output_dir = f"{tmp_path}/out"
    command = [
        "fit_extracts",
        "--input-dir",
        input_dir,
        "--output-dir",
        output_dir,
        "--nested",
        "--max-rejected-files",
        "1",
    ]
    assert cli.main(command) == 0
    write_files(
        tmp_path / "in", {"south/renamed.csv": MULTILINE_CSV.replace(b"price", b"cost")}
    )
    assert cli.main(command) == 2
    assert [
        release.estimates().count()
        for release in ReleaseStore(spark, output_dir).history()
    ] == [1]
