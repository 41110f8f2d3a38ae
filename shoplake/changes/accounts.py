"""Identity resolution: link customer accounts that belong to the same person."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, translate, trim, when

from shoplake.changes.envelope import parse_changes
from shoplake.operators.components import find_component_roots
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.schemas import Messages
from shoplake.sources.scratch import materialize


def link_accounts(customers: Messages) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively.

    Emails are trimmed and ASCII-lowercased before matching. Each account is linked only to the
    smallest id for each of its emails, so the edge count stays linear rather than quadratic, even
    when millions share an address. The group id is the smallest id in the connected component.
    """
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    account_emails = parse_changes(customers, ["id", "email"]).select(
        "id",
        when(expr("op != 'd' AND contains(email, '@')"), normalized_email).alias(
            "address"
        ),
    )
    account_emails = materialize(account_emails.distinct(), "addresses")

    valid_emails = account_emails.filter("address IS NOT NULL")
    shared_emails = (
        valid_emails.groupBy("address")
        .agg(F.min("id").alias("first_id"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    hot_keys = find_hot_keys(valid_emails, "address")["address"]
    edges = salted_join(
        valid_emails, shared_emails, "address", hot_keys, spread_by="id", how="inner"
    )

    members = find_component_roots(edges.select("id", "first_id"))
    group_sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    hot_keys = find_hot_keys(members, "root")["root"]
    linked = salted_join(
        members, group_sizes, "root", hot_keys, spread_by="node"
    ).unionByName(group_sizes.withColumn("node", col("root")))
    accounts = account_emails.select(col("id").alias("node")).distinct()
    return accounts.join(linked, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(root, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
