"""Tests for reading CSV extracts. All inputs are synthetic, and some are deliberately corrupt."""

import bz2
import csv
import gzip
import hashlib
import io
import itertools
import random
import zlib
from datetime import date

import pyarrow as pa
import pytest

from pricelever import Columns
from pricelever.plans import fitting, preparation
from pricelever.sources import archive, csv_lines, extracts, fingerprints
from pricelever.sources.release import ReleaseStore
from pricelever.sources.tables import read_output
from pricelever.streaming.jobs import ingest_extracts
from pricelever.streaming.runner import read_batches
from tests.comparison import assert_same_rows
from tests.samples import make_df

CSV_HEADER = b"product,price,demand\n"


def parse_csv_texts(spark, *texts):
    return extracts.parse_texts(
        make_df(spark, enumerate(texts), "file BIGINT, csv_text STRING")
    )


def test_columns_are_resolved_by_name_and_raw_values_are_preserved(spark):
    text = (
        '\ufeff\r\n"demand",note,product,price\r\n'
        '3,x,"Box 10""", 5 \r\n\r\n'
        '"N/A",x,"x ""y"",\r\n\nz",1\n'
        "4,x,007\n"
        '5,x,"in\\",2,\n'
        '6,x,19" screen\\,NA '
    )
    expected = [
        (0, 'Box 10"', None, " 5 ", "3"),
        (0, 'x "y",\r\n\nz', None, "1", None),
        (0, "007", None, None, "4"),
        (0, '19" screen\\', None, "NA ", "6"),
    ]
    assert_same_rows(
        extracts.get_accepted_records(parse_csv_texts(spark, text)), expected
    )
    assert_same_rows(
        extracts.get_rejections(parse_csv_texts(spark, text)),
        [(0, "overlong", "in\\", None, "2", "5")],
    )


def test_all_missing_value_markers_parse_as_null(spark):
    text = "product,price,demand\n" + "".join(
        f'{marker},"{marker}",1\n' for marker in extracts.MISSING_VALUES
    )
    assert_same_rows(
        extracts.get_accepted_records(parse_csv_texts(spark, text)),
        [(0, None, None, None, "1")] * 19,
    )


def test_audit_classifies_invalid_files(spark):
    texts = [
        None,
        "",
        "\ufeff\r\n\n",
        "product,price\na,1\n",
        "product,Price,demand",
        "product,price,demand,category",
    ]
    statuses = ["missing", "empty", "empty", "bad_header", "bad_header"]
    expected = [
        (file_id, status, *[None] * 5) for file_id, status in enumerate(statuses)
    ] + [(5, "ok", 4, True, 0, 0, 0)]
    assert_same_rows(extracts.audit_files(parse_csv_texts(spark, *texts)), expected)


def test_long_fields_are_not_truncated(spark):
    title = 'a"b,\n' * 100_000
    text = 'product,price,demand\n"' + title.replace('"', '""') + '",1,2'
    assert_same_rows(
        extracts.get_accepted_records(parse_csv_texts(spark, text)),
        [(0, title, None, "1", "2")],
    )


@pytest.mark.usefixtures("both_paths")
def test_csv_writer_output_round_trips(spark, with_options, tmp_path):
    rng, expected = random.Random(8), []
    for i in range(12):
        records = [
            {
                name: "".join(rng.choices('ab ,"\\\né😀', k=rng.randrange(1, 9)))
                for name in extracts.PANEL_COLUMNS
            }
            for _ in range(rng.choice([0, 3, 400]))
        ]
        buffer = io.StringIO()
        csv_options = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "lineterminator": "\r\n"[i % 2 :],
        }
        writer = csv.DictWriter(
            buffer, rng.sample(extracts.PANEL_COLUMNS, 4), **csv_options
        )
        writer.writeheader()
        writer.writerows(records)
        (tmp_path / f"extract [{i}] 100%.csv").write_bytes(
            ("\ufeff\n"[: i % 3] + buffer.getvalue()).encode()
        )
        expected += [tuple(record.values()) for record in records]
    with_options({"spark.sql.files.maxPartitionBytes": "2000"})
    assert_same_rows(
        extracts.get_accepted_records(
            extracts.read_extracts(spark, str(tmp_path))
        ).drop("file"),
        expected,
    )


@pytest.fixture
def few_tasks(monkeypatch):
    """Coalesce hundreds of tiny input splits into a few tasks."""
    original_describe_lines = csv_lines._describe_lines
    monkeypatch.setattr(
        csv_lines,
        "_describe_lines",
        lambda scan: original_describe_lines(scan).coalesce(8),
    )


def read_whole_and_chunked(spark, with_options, input_dir, piece_bytes):
    whole_file_df = extracts.read_extracts(spark, str(input_dir))
    records = whole_file_df.drop("sha256").collect()
    report = extracts.audit_files(whole_file_df).collect()
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"],
            str(piece_bytes),
        )
    )
    assert_same_rows(
        extracts.read_extracts(spark, str(input_dir)).drop("sha256"), records
    )
    return {row.file.rpartition("/")[2]: (row.status, row.n_records) for row in report}


@pytest.mark.usefixtures("few_tasks")
def test_whole_file_and_chunked_reads_match(spark, with_options, tmp_path):
    body = "lens,9,3,x\n" * 500
    (tmp_path / "broken header.csv").write_text(
        f'product,price,demand,"a\nnote"\n{body}'
    )
    (tmp_path / "inches.csv").write_text(
        f'product,price,demand,note\nTV 55",9,3,x\n{body}'
    )
    (tmp_path / "unclosed.csv").write_text(
        f'product,price,demand,note\n"TV,9,3,x\n{body}'
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"product,price,demand,note\n{body}".encode())
    )
    (tmp_path / "blank.csv").write_text("\r\n" * 100)
    (tmp_path / "no bytes 100%.csv").write_text("")
    assert read_whole_and_chunked(spark, with_options, tmp_path, 50) == {
        "broken header.csv": ("ok", 500),
        "inches.csv": ("ok", 501),
        "unclosed.csv": ("ok", 501),
        "packed.csv.gz": ("ok", 500),
        "blank.csv": ("empty", None),
        "no bytes 100%.csv": ("empty", None),
    }


@pytest.mark.usefixtures("few_tasks")
@pytest.mark.parametrize("piece_bytes", [5, 64])
def test_whole_file_and_chunked_reads_match_on_fuzzed_quoting(
    spark, with_options, tmp_path, piece_bytes, monkeypatch
):
    monkeypatch.setattr(
        csv_lines, "MAX_BROADCAST_BYTES", {5: 2**20, 64: -1}[piece_bytes]
    )
    rng = random.Random(piece_bytes)
    for i in range(60):
        prefix = rng.choice(["", "\ufeff", "\n\r\n", "\n" * 70])
        prefix += rng.choice(['"product",price,demand', "demand,price,product"])
        random_text = "".join(
            rng.choices(
                ['"', '""', ",", ',"', "\n", "\r\n", "\r", "a", "é"],
                k=rng.randrange(200),
            )
        )
        (tmp_path / f"{i}.csv").write_bytes(
            (prefix + rng.choice(",\n") + random_text).encode()
        )
    assert len(read_whole_and_chunked(spark, with_options, tmp_path, piece_bytes)) == 60


@pytest.mark.parametrize("piece_bytes", [300_000, 2**25])
def test_multi_megabyte_quoted_field_parses_as_one_value(
    spark, with_options, tmp_path, piece_bytes
):
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"],
            str(piece_bytes),
        )
    )
    title = "looks like,1,2\n" * 150_000
    (tmp_path / "a.csv").write_text(
        f'product,price,demand\nfirst,9,3\n"{title}",9,3\nlast,9,3'
    )
    actual = extracts.get_accepted_records(
        extracts.read_extracts(spark, str(tmp_path))
    ).select("product")
    assert_same_rows(actual, [("first",), (title,), ("last",)])


def test_fits_large_file_on_hadoop_only_filesystem(spark, with_options, tmp_path):
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"], "1000"
        )
    )
    content = (
        CSV_HEADER + b'"two\nlines",1,64\n"two\nlines",2,16\n"two\nlines",4,4\n' * 100
    )
    (tmp_path / "extracts").mkdir()
    (tmp_path / "extracts" / "large + 100%.csv").write_bytes(content)
    (tmp_path / "extracts" / "none + 100%.csv").write_bytes(b"")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./in", tmp_path.as_uri()
    )

    report = fitting.fit_extracts(
        spark, "viewfs://shop/in/extracts", str(tmp_path / "release")
    )
    assert report == fitting.FitReport(1, 0, 300, 300, 1, 1)
    expected = [
        (
            "viewfs://shop/in/extracts/large + 100%.csv",
            hashlib.sha256(content).hexdigest(),
            "ok",
        ),
        (
            "viewfs://shop/in/extracts/none + 100%.csv",
            hashlib.sha256().hexdigest(),
            "empty",
        ),
    ]
    assert_same_rows(
        ReleaseStore(spark, str(tmp_path / "release")).current().inputs(), expected
    )


def test_large_file_digests_match_on_hadoop_and_local_filesystems(
    spark, with_options, tmp_path
):
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"], "1000"
        )
    )
    payload = random.Random(9).randbytes(5000) + b"\r\n" * 25_000 + b"x"
    variants = itertools.product(
        [b"", b"\n", "\ufeff".encode()], [payload], [b"", b"\n", b"\n\n", b"\r"]
    )
    contents = {f"{i}.csv": b"".join(parts) for i, parts in enumerate(variants)}
    input_dir = write_files(
        tmp_path / "extracts", contents | {"packed.csv.gz": gzip.compress(payload)}
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vault.link./in", tmp_path.as_uri()
    )
    assert fingerprints.compute_source_digest(
        spark, "viewfs://vault/in/extracts"
    ) == fingerprints.compute_source_digest(spark, input_dir)


def test_large_file_records_are_not_shuffled(spark, with_options, tmp_path):
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"], "10000"
        )
    )
    (tmp_path / "a.csv").write_bytes(CSV_HEADER + b'"two\nlines",1,2\n' * 6000)
    records = extracts.read_extracts(spark, str(tmp_path)).selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_partition = [
        count for _, count in records.groupBy("task").count().collect()
    ]
    assert sum(rows_per_partition) == 6001 and max(rows_per_partition) <= 10000 / 16


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def make_numbered_csv(num_rows):
    return CSV_HEADER + b"".join(
        b'"%s\n",%d,1\n' % (hashlib.md5(b"%d" % n).hexdigest().encode(), n)
        for n in range(num_rows)
    )


def test_bzip2_file_is_split_across_tasks(spark, with_options, tmp_path):
    with_options({"spark.sql.files.maxPartitionBytes": "30000"})
    input_dir = write_files(
        tmp_path,
        {"a.csv.bz2": bz2.compress(make_numbered_csv(12_000), compresslevel=1)},
    )
    accepted_df = extracts.get_accepted_records(
        extracts.read_extracts(spark, input_dir)
    ).selectExpr("*", "spark_partition_id() AS task")
    rows = accepted_df.collect()
    assert sorted(int(row.price) for row in rows) == list(range(12_000))
    assert {len(row.product) for row in rows} == {33} and len(
        {row.task for row in rows}
    ) > 3


def test_reads_other_compression_extensions_supported_by_spark(spark, tmp_path):
    content = CSV_HEADER + b"lens,1,2"
    codecs = {"gzip": "gzip", "zst": "zstd", "zstd": "zstd"}
    contents = {
        f"a.csv.{extension}": pa.compress(content, codec, asbytes=True)
        for extension, codec in codecs.items()
    }
    records = extracts.read_extracts(
        spark,
        write_files(tmp_path, contents | {"a.csv.deflate": zlib.compress(content)}),
    )
    assert_same_rows(
        extracts.get_accepted_records(records).drop("file"),
        [("lens", None, "1", "2")] * 4,
    )


def test_load_archive_partitions_by_month_and_stores_rejections(spark, tmp_path):
    contents = {
        "2024-01/a.csv": CSV_HEADER + b"lens,1,2\nlens,1,2\nlens,1,2,3",
        "2024-01/b.csv.gz": gzip.compress(
            '\ufeffdemand,category,product,price\r\nNA,tv,"é\r\n",4\r\n'.encode()
        ),
        "2024-03/c.csv.bz2": bz2.compress(CSV_HEADER + b"007"),
        "2024-03/no header.csv.gz": gzip.compress(b"product,price\nlens,1\n"),
        "2024-04/nothing.csv.gz": gzip.compress(b""),
        "2024-04/nothing.csv.bz2": bz2.compress(b""),
        "2024-04/nothing.csv": b"",
    }
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected = [
        *[("a.csv", january, "none", "lens", None, "1", "2")] * 2,
        ("b.csv.gz", january, "gzip", "é\r\n", "tv", "4", None),
        ("c.csv.bz2", march, "bzip2", "007", None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(
            preparation.load_archive(
                spark, write_files(tmp_path / "in", contents), str(tmp_path)
            ),
            expected,
        )
    assert (
        len(list(tmp_path.glob("extracts/*/kind=panel/delivered_month=2024-03-01")))
        == 2
    )
    rejected_df = (
        read_output(spark, str(tmp_path), "extracts")
        .filter("kind = 'rejected'")
        .select("file", "reason")
    )
    empty_files = [
        (f"nothing.csv{extension}", "empty") for extension in ("", ".gz", ".bz2")
    ]
    assert_same_rows(
        rejected_df,
        [("a.csv", "overlong"), ("no header.csv.gz", "bad_header"), *empty_files],
    )


def test_small_extracts_are_compacted_into_one_file_per_month(spark, tmp_path):
    contents = {
        f"2024-0{1 + n % 2}/{n}.csv": CSV_HEADER + b"%s,1,2" % (b"x" * (1 + n))
        for n in range(100)
    }
    assert (
        preparation.load_archive(
            spark, write_files(tmp_path / "in", contents), str(tmp_path / "out")
        ).count()
        == 100
    )
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2


def test_archived_record_can_span_input_splits(spark, with_options, tmp_path):
    with_options(
        dict.fromkeys(
            [extracts.WHOLE_FILE_OPTION, "spark.sql.files.maxPartitionBytes"], "300000"
        )
    )
    title = "looks like,1,2\n" * 50_000
    input_dir = write_files(
        tmp_path,
        {"2024-01/a.csv": CSV_HEADER + f'first,9,3\n"{title}",9,3\nlast,9,3'.encode()},
    )
    assert_same_rows(
        preparation.load_archive(spark, input_dir).select("product"),
        [("first",), (title,), ("last",)],
    )


def test_small_compressed_files_are_streamed_only_if_large_when_decompressed(
    spark, with_options, tmp_path
):
    with_options({extracts.WHOLE_FILE_OPTION: "5000"})
    contents = {
        "two streams.csv.gz": gzip.compress(CSV_HEADER + b"le")
        + gzip.compress(b"ns,1,2"),
        "two streams.csv.bz2": bz2.compress(CSV_HEADER + b"le")
        + bz2.compress(b"ns,1,2"),
        "long.csv.gz": gzip.compress(CSV_HEADER + b"lens,1,2\n" * 9000),
    }
    source = extracts.Extracts.at(spark, write_files(tmp_path, contents))
    assert_same_rows(source.streamed.select("_metadata.file_name"), [("long.csv.gz",)])
    records = source.records.collect()
    assert [row.product for row in records if row.outcome] == ["lens"] * 9002
    digests = {
        hashlib.sha256(content).hexdigest()
        for name, content in contents.items()
        if name != "long.csv.gz"
    }
    assert {row.sha256 for row in records} == {*digests, None}


CORRUPT_FILES = {
    "cut off.csv.gz": gzip.compress(make_numbered_csv(5000))[:-500],
    "plain.csv.gz": CSV_HEADER,
    "cut off.csv.bz2": bz2.compress(make_numbered_csv(5000))[:-8],
    "plain.csv.bz2": CSV_HEADER,
    "altered.csv.bz2": bz2.compress(make_numbered_csv(5000))
    .replace(b"aa", b"ab")
    .replace(b"\x80", b"\x81"),
}


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_file_fails_load_before_writing_output(spark, tmp_path, name):
    input_dir = write_files(
        tmp_path / "in",
        {
            "2024-01/good.csv": CSV_HEADER + b"lens,1,2",
            f"2024-01/{name}": CORRUPT_FILES[name],
        },
    )
    with pytest.raises(extracts.DamagedExtractError, match=name):
        preparation.load_archive(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_stream_rejects_corrupt_files_without_failing(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        CORRUPT_FILES | {"good.csv.gz": gzip.compress(CSV_HEADER + b"lens,1,2")},
    )
    assert_same_rows(
        ingest_extracts(spark, input_dir, str(tmp_path / "out")).drop("file"),
        [("lens", None, 1.0, 2.0)],
    )
    reasons = read_batches(spark, str(tmp_path / "out" / "rejected"), "reason STRING")
    assert_same_rows(reasons, [("damaged",)] * len(CORRUPT_FILES))


def test_large_bzip2_file_without_blocks_is_corrupt(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"plain.csv.bz2": bytes(extracts.DEFAULT_WHOLE_FILE_BYTES + 1)}
    )
    with pytest.raises(extracts.DamagedExtractError, match="plain.csv.bz2"):
        extracts.read_extracts(spark, input_dir)


def test_stream_reports_each_zero_byte_file_once(spark, tmp_path):
    for new_files in (
        {"a 100%.csv": b"", "b.csv": CSV_HEADER + b"lens,1,2"},
        {"c.csv": b""},
    ):
        assert (
            ingest_extracts(
                spark, write_files(tmp_path / "in", new_files), str(tmp_path / "out")
            ).count()
            == 1
        )
    rejected_df = read_batches(
        spark, str(tmp_path / "out" / "rejected"), "file STRING, reason STRING"
    )
    actual = rejected_df.selectExpr("substring_index(file, '/', -1)", "reason")
    assert_same_rows(actual, [("a 100%.csv", "empty"), ("c.csv", "empty")])


def test_header_names_can_be_configured(spark):
    texts = make_df(
        spark, [(1, "it's,price,views\nlens,2,3")], "file BIGINT, csv_text STRING"
    )
    records = extracts.parse_texts(texts, Columns(product="it's", demand="views"))
    assert_same_rows(
        extracts.get_accepted_records(records), [(1, "lens", None, "2", "3")]
    )


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV extracts"):
        extracts.read_extracts(spark, str(tmp_path / "absent"))


def test_archived_extracts_are_restored_byte_for_byte(spark, tmp_path):
    texts = {1: "\ufeffa,é\r\n", -2: "", 3: None}
    archive.restore_extracts(
        make_df(spark, texts.items(), "file_id BIGINT, csv_text STRING"), str(tmp_path)
    )
    restored = {path.name: path.read_bytes() for path in tmp_path.glob("*.csv")}
    assert restored == {"1.csv": texts[1].encode(), "-2.csv": b""}


@pytest.mark.usefixtures("both_paths")
def test_source_digest_depends_only_on_file_contents(spark, tmp_path):
    def write_and_digest(subdir, **contents):
        (tmp_path / subdir).mkdir()
        for name, content in contents.items():
            (tmp_path / subdir / f"{name} 1.csv").write_bytes(content)
        return fingerprints.compute_source_digest(spark, str(tmp_path / subdir))

    large_content = b"x" * 9000
    assert (
        write_and_digest("lone", a=large_content)
        == hashlib.sha256(large_content).hexdigest()
    )
    pair_digest = write_and_digest("pair", a=large_content, b=b"y")
    assert (
        write_and_digest("renamed", c=b"y", d=large_content)
        == pair_digest
        != write_and_digest("other", a=large_content, b=b"z")
    )
    assert (
        write_and_digest("empty")
        == fingerprints.compute_source_digest(spark, str(tmp_path / "absent"))
        == "unknown"
    )
    assert write_and_digest("no bytes", a=b"") == hashlib.sha256(b"").hexdigest()
    assert write_and_digest("one more", a=large_content, b=b"y", c=b"") != pair_digest
