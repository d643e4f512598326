"""Source table schemas and the header aliases used in the exported sheets."""

from __future__ import annotations

from dataclasses import replace

from haulbook.sources.headers import Field, Layout

# A row's position in its source. Generated on read for sheets that lack this column.
ROW_NO = Field("row_no", type="bigint", optional=True)

INVOICES = Layout(
    "invoices",
    (
        ROW_NO,
        Field("empresa", ("EMPRESA",), "int"),
        Field("nff", ("NFF",), "bigint"),
        Field("data_saida", ("DATA SAÍDA",)),
        Field("cod_cliente", ("COD. CLIENTE",)),
        Field("nome_cliente", ("NOME CLIENTE",), optional=True),
        Field("uf", ("UF",)),
        Field("cidade", ("CIDADE",), optional=True),
        Field("cod_cep", ("COD. CEP",), optional=True),
        Field("transportadora", ("TRANSPORTADORA",)),
        Field("nome_transportadora", ("NOME TRANSPORTADORA",)),
        Field("placa", ("PLACA",), optional=True),
        Field("peso_bruto", ("PESO BRUTO",), "double", optional=True),
        Field("valor_total", ("VALOR TOTAL MERC",), "double", optional=True),
        Field("observacao", ("OBSERVAÇÃO",), optional=True),
    ),
)

OCCURRENCES = Layout(
    "occurrences",
    (
        Field("documento", ("DOCUMENTO",), "bigint"),
        Field("empresa", ("EMPRESA",)),
        Field("cod_cliente", ("COD. CLIENTE",)),
        Field("uf", ("UF",)),
        Field("motivo", ("MOTIVO OCORRÊNCIA",), "int"),
        Field("data_inclusao", ("DATA INCLUSÃO",)),
        Field("desc_just", ("DESC JUST OC",)),
        Field("transp", ("TRANSP",)),
        Field("peso_liquido", ("PESO LIQUIDO",), "double", optional=True),
    ),
)

CUSTOMER_REGISTRY = Layout(
    "customer_registry",
    (
        ROW_NO,
        Field("cod_cliente", ("COD. CLIENTE",)),
        Field("nome_canal", ("NOME CANAL",)),
    ),
)

TRIPS = Layout(
    "trips",
    (
        Field("id_viagem", ("ID",), "bigint"),
        Field("data_rota", ("DATA",)),
        Field("peso", ("PESO",)),
        Field("capac", ("CAPAC.",)),
        Field("custo_frete", ("CUSTO FRETE",)),
        Field("entregas", ("ENTREGAS",)),
        Field("veiculo", ("VEICULO",)),
        Field("faixa", ("FAIXA",)),
        Field("rota", ("ROTA",)),
        Field("motorista", ("TRANSPORTADORA - MOTORISTA",)),
    ),
    title_lines=10,
)

TRIPS_B = Layout(
    "trips_b",
    (
        Field("id_viagem", ("ID",), "bigint"),
        Field("data_rota", ("Data",)),
        Field("numero_paradas", ("Número de paradas",)),
        Field("tipo_equipamento", ("Tipos de Equipamento",)),
        Field("peso_total", ("Entrega Total PESO",)),
        Field("capacidade", ("Capacidade",)),
        Field("frete", ("Frete",)),
    ),
)

FLEET_OFFERED = Layout(
    "fleet_offered",
    (
        Field("data_frota", ("Data",)),
        Field("transportadora", ("Transportadora",)),
        Field("veiculo", ("Veiculo",)),
    ),
)
FLEET_USED = replace(FLEET_OFFERED, name="fleet_used")

ORDERS_DEDICATED = Layout(
    "orders_dedicated",
    (
        ROW_NO,
        Field("data_saida", ("Data Saída",)),
        Field("carro_n", ("Carro N",)),
        Field("razao_social", ("Razão Social",)),
        Field("cidade", ("Cidade",), optional=True),
        Field("uf", ("UF",), optional=True),
        Field("peso_kg", ("Peso",)),
    ),
    by_prefix=True,
    may_be_absent=True,
)
ORDERS_PLANNED = replace(ORDERS_DEDICATED, name="orders_planned")

ORDERS_PENDING = Layout(
    "orders_pending",
    (
        Field("cliente", ("Cliente",)),
        Field("municipio", ("Município",)),
        Field("estado", ("Estado",)),
        Field("entrega_peso", ("Entrega Peso",)),
    ),
    may_be_absent=True,
)

MANIFESTS = Layout(
    "manifests",
    (
        Field("num_romaneio", ("NUM. ROMANEIO", "ROMANEIO")),
        Field("data_saida", ("DATA SAÍDA",)),
        Field("modelo_veiculo", ("MODELO VEICULO", "TIPO VEICULAR")),
        Field("cidade", ("CIDADE",)),
        Field("qtd_nf", ("Contagem de NFF", "NFF", "QTD NF")),
        Field("peso_bruto", ("Soma de PESO BRUTO", "PESO BRUTO", "PESO")),
        Field(
            "valor_total_merc",
            ("Soma de VALOR TOTAL MERC", "VALOR TOTAL MERC", "VALOR"),
        ),
        # The pivot export stores the vehicle count in its ninth column, under a blank header.
        Field(
            "qtd_veiculos",
            ("QTD VEICULOS", "VEICULOS", "column 9"),
            optional=True,
            default="1",
        ),
        Field("frete_dedicado", ("FRETE DEDICADO",)),
        Field("frete_fracionado", ("FRETE FRACIONADO",)),
    ),
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        INVOICES,
        OCCURRENCES,
        CUSTOMER_REGISTRY,
        TRIPS,
        TRIPS_B,
        FLEET_OFFERED,
        FLEET_USED,
        ORDERS_DEDICATED,
        ORDERS_PLANNED,
        ORDERS_PENDING,
        MANIFESTS,
    )
}
