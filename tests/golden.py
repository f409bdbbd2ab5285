"""A tiny hand-made ledger and registry whose results are worked out by hand.

All rows are made up for the tests. Three quarterly archives, one member
each; a registry that lacks operator 100003 and lists 100005, which has
no expenses.
"""

from __future__ import annotations

import datetime as dt

HEADER = ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]

# (archive_path, reg_ans, account, description, closing balance)
LEDGER = [
    ("2024/4T2024.zip", "100001", "411", "EVENTOS CONHECIDOS", "1.000,00"),
    ("2024/4T2024.zip", "100002", "411", "Sinistros a liquidar", "2.000,00"),
    ("2024/4T2024.zip", "100003", "411", "EVENTOS CONHECIDOS", "500,00"),
    ("2024/4T2024.zip", "100001", "311", "EVENTOS CONHECIDOS", "9.999,99"),
    ("2024/4T2024.zip", "100001", "461", "DESPESAS ADMINISTRATIVAS", "8.888,88"),
    ("2025/1T2025.zip", "100001", "411", "EVENTOS CONHECIDOS", "1.500,00"),
    ("2025/1T2025.zip", "100001", "412", "Estorno de eventos", "-100,00"),
    ("2025/1T2025.zip", "100002", "411", "Sinistros a liquidar", "3.000,00"),
    ("2025/1T2025.zip", "100002", "412", "Sinistros a liquidar", "0,00"),
    ("2025/2T2025.zip", "100001", "411", "EVENTOS CONHECIDOS", "2.500,00"),
    ("2025/2T2025.zip", "100002", "411", "Sinistros a liquidar", "1.000,00"),
    ("2025/2T2025.zip", "100004", "411", "EVENTOS CONHECIDOS", "700,00"),
]

# (key, tax id, name, modality, state)
REGISTRY = [
    ("100001", "11.222.333/0001-81", "ALFA SAÚDE", "Cooperativa", "SP"),
    ("100002", "11222333000182", "BETA VIDA", "Medicina de Grupo", "RJ"),
    ("100004", "11444777000161", "DELTA ODONTO", "Odontologia", "SP"),
    ("100005", "10000000000145", "EPSILON", "Cooperativa", "MG"),
]

ARCHIVES = ["2024/4T2024.zip", "2025/1T2025.zip", "2025/2T2025.zip"]


def write_golden(spark, folder: str) -> None:
    """Write the golden tables as Parquet files named like the raw tables."""
    members = [
        (i + 1, path, path.split("/")[1].replace(".zip", "_DC.csv"), HEADER, True, dt.datetime(2025, 8, 1) + dt.timedelta(days=i))
        for i, path in enumerate(ARCHIVES)
    ]
    spark.createDataFrame(
        members, "member_id bigint, archive_path string, member_name string, header array<string>, "
        "readable boolean, published_at timestamp"
    ).write.mode("overwrite").parquet(f"{folder}/ledger_members.parquet")
    lines = []
    for n, (path, reg, account, description, amount) in enumerate(LEDGER):
        lines.append((ARCHIVES.index(path) + 1, n + 2, "2025-01-01", reg, account, description, "0,00", amount, None))
    spark.createDataFrame(
        lines, "member_id bigint, line_no int, data string, reg_ans string, cd_conta_contabil string, "
        "descricao string, vl_saldo_inicial string, vl_saldo_final string, extra_fields string"
    ).write.mode("overwrite").parquet(f"{folder}/ledger_lines.parquet")
    spark.createDataFrame(
        [(1, "operadoras_ativas.csv", ["REGISTRO_OPERADORA", "CNPJ", "RAZAO_SOCIAL", "MODALIDADE", "UF"],
          dt.datetime(2025, 9, 1))],
        "file_id bigint, file_name string, header array<string>, published_at timestamp",
    ).write.mode("overwrite").parquet(f"{folder}/registry_files.parquet")
    spark.createDataFrame(
        [(1, i + 2, key, cnpj, name, None, modality, state, None, None)
         for i, (key, cnpj, name, modality, state) in enumerate(REGISTRY)],
        "file_id bigint, line_no bigint, reg_key string, cnpj string, razao_social string, nome_fantasia string, "
        "modalidade string, uf string, cidade string, data_registro string",
    ).write.mode("overwrite").parquet(f"{folder}/registry_rows.parquet")
