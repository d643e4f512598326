"""Small source tables dominated by nulls, duplicates, malformed values and edge cases.

All values are synthetic, and the malformed ones are intentional.
"""

from __future__ import annotations

import random

NBSP, WIDE_SPACE = chr(0xA0), chr(0x3000)

DAYS = [
    *(f"2026-01-{day}" for day in range(22, 32)),
    *(f"2026-02-0{day}" for day in range(1, 7)),
    *["2025-12-31", "2026-04-01", "2026-01-30 23:59:00", f"\t2026-02-01{NBSP}"],
] * 2 + [
    None,
    "",
    "2026-02-30",
    "2026-1-5",
    "1899-12-31",
    "2026-01-30T10:00",
    "A DEFINIR",
]
SERIAL_DAYS = [*DAYS, "46052", "46053.75", " 46054 ", "1", "-3", "4.6055e4", "999999"]
AMOUNTS = [
    *[
        "0",
        "1",
        "12.5",
        "835",
        "1000",
        "674.5",
        "0.005",
        "2.675",
        "-40",
        "1e3",
        " 7. ",
        ".5",
    ],
    *["0.1234567", f"{NBSP}20", "1.234,50", "#N/D", "NaN", "1e12", "", None],
]
DOUBLES = [
    0.0,
    0.1,
    0.2,
    15.0,
    20.0,
    20.01,
    50.0,
    100.0,
    -3.5,
    2.675,
    1.0005,
    1e-7,
    0.1 + 0.2,
]
DOUBLES += [4321987654.321, 1e12, float("nan"), float("inf"), None]
CUSTOMERS = [
    "7",
    "7",
    "7.0",
    "007",
    " 8",
    "8",
    "9",
    "1000",
    "777",
    "3.188",
    "AVULSO",
    "",
    None,
]
CARRIERS = [
    "100",
    "100",
    "100.0",
    "200",
    " 200",
    "300",
    "300",
    "500",
    "2.5",
    "RETIRA",
    None,
]
CARRIER_NAMES = [
    "ALFA",
    "ALFA",
    "ALFA ",
    "alfa",
    "Álamo",
    "BETA",
    "DEPOT B",
    "TOTAL",
    "",
    None,
]
STATES = ["SP"] * 12 + ["sp", "SP ", "MG", "BA", "XX", "", None]
CITIES = [
    *["SAO PAULO", "são paulo ", "PRAIA ALTA", "vila nova", "RIO  DAS\tPEDRAS"],
    *["DO MEIO DE DA DOS", "EMBU-MIRIM D'OESTE E BARRA", "TOTAL", " ", None],
]
POSTAL_CODES = [
    "1310100",
    "01310-100",
    "1310100.0",
    "07000000",
    "123456789",
    "0",
    "S/CEP",
    None,
]
NAMES = [
    "SHOP",
    "shop ",
    f"BAR{WIDE_SPACE}",
    "BAR",
    "OWN PLANT",
    " own plant",
    "OWN LAB",
    "",
    None,
]
LEGAL_NAMES = [
    *NAMES,
    'BAR "DO ZÉ", LTDA',
    "TWO\nLINES",
    "CR\r\nLF\rCR",
    "BACK\\SLASH; ME",
]
PLATES = ["AAA-0001", " aaa 0001", "BBB0002", "-", "", None]
VEHICLES = ["VAN", "VAN", "van", f"VAN{NBSP}", "TRUCK", "TOTAL", "TT", "", None]
REASONS = [
    *["FORA DE HORARIO"] * 5,
    "fora de horario",
    "FORA DE HORÁRIO",
    "Água",
    "N/A",
    "",
    None,
]

_FLEET = {"data_frota": DAYS, "transportadora": CARRIER_NAMES, "veiculo": VEHICLES}
_ORDERS = {
    "data_saida": SERIAL_DAYS,
    "carro_n": ["3", "3.0", "03", "2.50", "100", "-0", " x3 ", "X3", "", None],
    "razao_social": LEGAL_NAMES,
    "cidade": CITIES,
    "uf": STATES,
    "peso_kg": AMOUNTS,
}

COLUMN_VALUES = {
    "invoices": {
        "empresa": [9, 9, 9, 30, 30, 105, None],
        "nff": [1, 1, 2, 3, 4, 5, None],
        "data_saida": DAYS,
        "cod_cliente": CUSTOMERS,
        "nome_cliente": NAMES,
        "uf": STATES,
        "cidade": CITIES,
        "cod_cep": POSTAL_CODES,
        "transportadora": CARRIERS,
        "nome_transportadora": CARRIER_NAMES,
        "placa": PLATES,
        "peso_bruto": DOUBLES,
        "valor_total": DOUBLES,
        "observacao": [None, None, "", "long remark " * 50],
    },
    "occurrences": {
        "documento": [1, 1, 2, 3, 4, 99, None],
        "empresa": ["09", "9", " 9.0 ", "30", "30", "105", "", None],
        "cod_cliente": CUSTOMERS,
        "uf": STATES,
        "motivo": [2014] * 6 + [1, None],
        "data_inclusao": DAYS,
        "desc_just": REASONS,
        "transp": [*CARRIERS, "400", "999"],
        "peso_liquido": DOUBLES,
    },
    "customer_registry": {
        "cod_cliente": CUSTOMERS,
        "nome_canal": ["RETAIL", "Retail", "", None],
    },
    "trips": {
        "id_viagem": [1, 1, 2, 3, 10**15, None],
        "data_rota": DAYS,
        **dict.fromkeys(("peso", "capac", "custo_frete", "entregas"), AMOUNTS),
        "veiculo": VEHICLES,
        "faixa": ["1", "2.0", "3", "7", "2.5", "0", "LONGA", None],
        "rota": ["VESPERTINA", " vespertina", "Frescal ", "SETOR 1", "", None],
        "motorista": ["TL", "tl ", "ALFA - M1", None],
    },
    "trips_b": {
        "id_viagem": [1, 2, None],
        "data_rota": DAYS,
        **dict.fromkeys(
            ("numero_paradas", "peso_total", "capacidade", "frete"), AMOUNTS
        ),
        "tipo_equipamento": VEHICLES,
    },
    "fleet_offered": _FLEET,
    "fleet_used": _FLEET,
    "orders_dedicated": _ORDERS,
    "orders_planned": _ORDERS,
    "orders_pending": {
        "cliente": LEGAL_NAMES,
        "municipio": CITIES,
        "estado": ["sp", " ", None],
        "entrega_peso": [
            "2.468,15",
            "1.200",
            "0,125",
            "-0,005",
            " 12,5 ",
            "12 kg",
            "1,2,3",
            None,
        ],
    },
    "manifests": {
        "num_romaneio": ["1", " 1-b ", None],
        "data_saida": DAYS,
        "modelo_veiculo": VEHICLES,
        "cidade": CITIES,
        **dict.fromkeys(
            ("qtd_nf", "peso_bruto", "valor_total_merc", "qtd_veiculos"), AMOUNTS
        ),
        **dict.fromkeys(("frete_dedicado", "frete_fracionado"), AMOUNTS),
    },
}
ROW_COUNTS = {
    "invoices": 700,
    "occurrences": 600,
    "trips": 250,
    "customer_registry": 8,
    "trips_b": 30,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every table, a third of which duplicate the first few rows."""
    rng = random.Random(seed)
    tables = {}
    for table, columns in COLUMN_VALUES.items():
        size = ROW_COUNTS.get(table, 60)
        rows = [
            {name: rng.choice(values) for name, values in columns.items()}
            for _ in range(size)
        ]
        rows += rng.choices(rows[:4], k=size // 2)
        row_numbers = rng.sample(range(3 * size), len(rows))
        tables[table] = [
            {**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)
        ]
    return tables
