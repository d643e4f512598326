"""Entity resolution for customer codes that likely refer to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions import cells
from haulbook.operators.components import connected_components
from haulbook.operators.execution import materialize_as_table
from haulbook.operators.joins import join_lookups
from haulbook.operators.rows import aliased, project, with_required_columns

_MATCH_COLUMNS = ["name", "postal"]


def resolve_customer_identities(invoices: DataFrame) -> DataFrame:
    """Group customer codes that share a name and postal code, directly or transitively.

    The group id is the smallest code in the group. Each code is linked only to the smallest code
    with the same match key, so a key with n codes produces n edges instead of n squared.
    """
    raw_customers = invoices.select("cod_cliente", "nome_cliente", "cod_cep").distinct()
    customers = materialize_as_table(
        project(
            with_required_columns(raw_customers, customer=cells.code("cod_cliente")),
            "customer",
            name=cells.clean("nome_cliente"),
            postal=cells.postal_code("cod_cep"),
        )
    )
    matchable = customers.filter("name != '' AND postal RLIKE '[1-9]'")
    min_codes = matchable.groupBy(*_MATCH_COLUMNS).agg(*aliased(other="min(customer)"))
    edges = project(
        join_lookups(matchable, (min_codes, _MATCH_COLUMNS)), "other", node="customer"
    )

    members = connected_components(edges).withColumnRenamed("node", "customer")
    groups = members.groupBy("component").agg(
        *aliased(smallest="min(customer)", size="count(*)")
    )
    customer_groups = join_lookups(members, (groups, ["component"]))
    return project(
        customers.select("customer")
        .distinct()
        .join(customer_groups, "customer", "left"),
        "customer",
        group_id="coalesce(smallest, customer)",
        group_size="coalesce(size, 1)",
    )
