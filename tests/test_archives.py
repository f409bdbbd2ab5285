"""Delivered files, made up here: headers that drift, damaged archives and members, and an archive over 2 GiB."""

from __future__ import annotations

import csv
import io
import json
import zipfile

from ledgerlens.sources import archives
from ledgerlens.sources.archives import LEDGER_COLUMNS, read_ledger_archives, read_ledger_files, scan_delivered

FIRST = " vl_saldo_final ;REG_ANS;cd_conta_contabil\n1.000,00;100001;411\n5,00;100002;411;extra\n7,00;100003\n\n".encode("ISO-8859-1")
SECOND = 'CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n41;"SINISTRO; de ""saúde""\nantigo";3\n'.encode("ISO-8859-1")


def _lines(df):
    return [tuple(r) for r in df.select("archive_path", "member_name", "line_no", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final").orderBy("archive_path", "member_name", "line_no").collect()]


def test_plain_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "4T2024_DC.csv").write_bytes(FIRST)
    name = ("2024/4T2024_DC.csv", "4T2024_DC.csv")
    assert _lines(read_ledger_files(spark, str(tmp_path))) == [
        (*name, 2, "100001", "411", None, "1.000,00"), (*name, 4, "100003", None, None, "7,00"), (*name, 5, None, None, None, None)]
    assert read_ledger_archives(spark, str(tmp_path)).count() == 0


def test_damage_is_reported_and_the_rest_loads(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    path = tmp_path / "2024" / "1T2024.ZIP"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("in/good.csv", SECOND)
        archive.writestr("bad.csv", SECOND.replace(b"SINISTRO", b"DAMAGED!"))
        archive.writestr("notes.pdf", b"no table")
        archive.writestr("empty.TXT", b"")
    path.write_bytes(path.read_bytes().replace(b"DAMAGED!", b"damaged!"))
    (tmp_path / "2024" / "2T2024.zip").write_bytes(b"not an archive")
    assert _lines(read_ledger_archives(spark, f"file:{tmp_path}")) == [("2024/1T2024.ZIP", "good.csv", 2, None, "41", 'SINISTRO; de "saúde"\nantigo', "3")]
    problems = scan_delivered(spark, str(tmp_path), LEDGER_COLUMNS).where("problem is not null").collect()
    assert {(r.archive_path, r.member_name, r.problem) for r in problems} == {
        ("2024/1T2024.ZIP", "bad.csv", "corrupt member"), ("2024/1T2024.ZIP", "notes.pdf", "not delimited"),
        ("2024/1T2024.ZIP", "empty.TXT", "empty file"), ("2024/2T2024.zip", None, "corrupt archive")}


def test_archive_over_two_gibibytes(spark, tmp_path):
    # The archive's members lie behind a gap that takes no room on disk.
    (tmp_path / "2023").mkdir()
    path = tmp_path / "2023" / "3T2023.zip"
    with open(path, "wb") as file:
        file.truncate(2**31 + 2**20)
    with zipfile.ZipFile(path, "a") as archive:
        archive.writestr("a.csv", FIRST)
        archive.writestr("b.csv", SECOND)
    found = read_ledger_archives(spark, str(tmp_path))
    assert [r[1:3] for r in _lines(found)] == [("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2)]
    assert found.rdd.getNumPartitions() == 2


def test_blocks_with_and_without_quotes_give_the_same_records(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 64)
    plain = [f"{i};nº {i};;{i}\r\n" for i in range(40)]
    odd = ['7;"long; text\n' + "more ""text""\n" * 20 + '";;1\n', "1;2;3;4;5\n", "\n", "5\n", "a;b;c;d\re;f;g;h\n", ";;;\n", "x;y;z;NA"]
    text = "REG_ANS;DESCRICAO;OUTRA;VL_SALDO_FINAL\n" + "".join([*plain, odd[0], *plain, *odd[1:3], *plain, *odd[3:]])
    (tmp_path / "a.csv").write_bytes(text.encode("latin-1"))
    reader = archives.DeliveredReader({"path": str(tmp_path), "columns": json.dumps(LEDGER_COLUMNS)})
    got = [r for batch in reader.read(reader.partitions()[0]) for r in batch.to_pylist()][1:]
    records = list(enumerate(csv.reader(io.StringIO(text, newline=""), delimiter=";"), start=1))[1:]
    padded = [(n, [f or None for f in fields] + [None] * 4) for n, fields in records if len(fields) <= 4]
    assert [(r["line_no"], r["reg_ans"], r["descricao"], r["vl_saldo_final"], r["data"]) for r in got] == [(n, f[0], f[1], f[3], None) for n, f in padded]


def test_text_without_quotes_is_split_as_a_whole():
    count, places, fields = archives.split_plain("1;é;\n1;2;3;4\n;b;c\n".encode("latin-1"), 3, [0, 1])
    assert (count, places.tolist(), fields[0].to_pylist(), fields[1].to_pylist()) == (3, [0, 2], ["1", None], ["é", "b"])
    assert archives.split_plain(b'1;"2";3\n', 3, [0]) is None and archives.split_plain(b"1;2\n", 3, [0]) is None
