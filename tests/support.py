"""Test helpers for building small input folders and comparing results with reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.sources.layouts import LAYOUTS
from haulbook.statements import expand

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
}

# Disable automatic broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# All names, codes and license plates in these tests are synthetic.
RULES = [
    ("carrier_a", "100", None),
    ("carrier_a", "200", None),
    ("carrier_a", "400", None),
    ("carrier_b", "300", None),
    ("carrier_rename", "DEPOT B", "FLEET B"),
    ("internal_customer", "OWN PLANT", None),
    ("internal_prefix", "OWN", None),
    ("capital_town", "SAO PAULO", None),
    ("capital_town", "SÃO PAULO", None),
    ("coast_town", "PRAIA ALTA", None),
    ("metro_town", "VILA NOVA", None),
    ("town_display", "VILA NOVA", "Vila Nóva"),
    ("town_display", "PRAIA ALTA", None),
    ("postal_zone", "01", "Centro"),
    ("state_region", "SP", "Sudeste"),
    ("state_region", "MG", "Sudeste"),
    ("state_region", "BA", "Nordeste"),
    ("state_region", "XX", None),
]

DEFAULT_ORDER = {
    "data_saida": "2026-03-10",
    "carro_n": "1",
    "razao_social": "SHOP LTDA",
    "cidade": "SAO PAULO",
    "uf": "SP",
    "peso_kg": "100",
}
DEFAULT_VEHICLE = {
    "data_frota": "2026-03-10",
    "transportadora": "ALFA",
    "veiculo": "VAN",
}

# A typical row for each table; tests specify only the columns they override.
DEFAULT_ROWS = {
    "invoices": {
        "empresa": 9,
        "nff": 1,
        "data_saida": "2026-03-10",
        "cod_cliente": "7",
        "nome_cliente": "SHOP",
        "uf": "SP",
        "cidade": "SAO PAULO",
        "cod_cep": "1310100",
        "transportadora": "100",
        "nome_transportadora": "ALFA",
        "placa": "AAA-0001",
        "peso_bruto": 10.0,
        "valor_total": 50.0,
    },
    "occurrences": {
        "documento": 1,
        "empresa": "09",
        "cod_cliente": "7",
        "uf": "SP",
        "motivo": 2014,
        "data_inclusao": "2026-03-10",
        "desc_just": "FORA DE HORARIO",
        "transp": "100",
        "peso_liquido": 10.0,
    },
    "customer_registry": {"cod_cliente": "7.0", "nome_canal": "RETAIL"},
    "trips": {
        "id_viagem": 1,
        "data_rota": "2026-03-10",
        "peso": "1000",
        "capac": "2000",
        "custo_frete": "550",
        "entregas": "10",
        "veiculo": "VAN",
        "faixa": "1",
        "rota": "SETOR 1",
        "motorista": "ALFA - M1",
    },
    "trips_b": {
        "id_viagem": 1,
        "data_rota": "2026-03-10",
        "numero_paradas": "5",
        "tipo_equipamento": "VAN",
        "peso_total": "1000",
        "capacidade": "2000",
        "frete": "500",
    },
    "fleet_offered": DEFAULT_VEHICLE,
    "fleet_used": DEFAULT_VEHICLE,
    "orders_dedicated": DEFAULT_ORDER,
    "orders_planned": DEFAULT_ORDER,
    "orders_pending": {
        "cliente": "SHOP",
        "municipio": "ITU",
        "estado": "SP",
        "entrega_peso": "1",
    },
    "manifests": {
        "num_romaneio": "1",
        "data_saida": "2026-03-10",
        "modelo_veiculo": "VAN",
        "cidade": "ITU",
        "qtd_nf": "2",
        "peso_bruto": "100",
        "valor_total_merc": "1000",
        "qtd_veiculos": "1",
        "frete_dedicado": "300",
        "frete_fracionado": "400",
    },
}


def write_source(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to Parquet, assigning a sequential ``row_no`` where none is given."""
    schema = pa.schema(
        (field.name, ARROW_TYPES[field.type]) for field in LAYOUTS[table].fields
    )
    records = [
        {"row_no": n, **DEFAULT_ROWS[table], **row}
        for n, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(
    folder: Path, rules: Iterable[tuple] = RULES, **tables: Iterable[Mapping]
) -> str:
    """Write a complete input folder, leaving unspecified tables empty."""
    for name in LAYOUTS:
        write_source(folder / f"{name}.parquet", name, tables.get(name, ()))
    schema = pa.schema(
        (name, pa.string()) for name in ("list_name", "entry", "mapped_to")
    )
    rules_table = pa.Table.from_pylist(
        [dict(zip(schema.names, rule)) for rule in rules], schema
    )
    pq.write_table(rules_table, folder / "rule_lists.parquet")
    return str(folder)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame so that expressions on it are evaluated with codegen."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).repartition(3)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(target: object, attribute: str, after: bool = False):
    """Patch a function or method to raise ``SimulatedCrash`` before or after it runs."""
    original = getattr(target, attribute)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, attribute, crash)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` on the parameters of every selected test that uses the requesting fixture.

    Planning dominates the runtime of small queries, so running them concurrently is much faster.
    """
    cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


class PlanLog:
    """Log of the physical plans executed by a session, including a query's eager actions."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.last_seen = -1

    def take_new(self) -> list[str]:
        """Return the plans of the executions started since the last call."""
        self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        executions = (
            self.spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        reverse_iter = executions.reverseIterator()
        plans = {}
        while (
            reverse_iter.hasNext()
            and (execution := reverse_iter.next()).executionId() > self.last_seen
        ):
            plans[execution.executionId()] = execution.physicalPlanDescription()
        self.last_seen = max(plans, default=self.last_seen)
        return list(plans.values())


def run_duckdb_query(sql: str, folder: str) -> list[tuple]:
    """Run SQL in DuckDB over an input folder, expanding references to the library's statements."""
    with _connect_with_views(folder) as connection:
        return connection.sql(expand(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result for the same input folder."""
    with _connect_with_views(folder) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def _connect_with_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
