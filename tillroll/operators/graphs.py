"""Graph walks over the tables: management chains and duplicate customers.

Both run as a loop of DataFrame joins and aggregates whose number of rounds
grows with the logarithm of the chain length (pointer jumping), not with the
data size. Each round's state is checkpointed to the shared checkpoint folder,
so the plan stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import shared_folder
from tillroll.operators.skew import lookup


def _cut(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Depth, top manager and status of each employee's chain of managers.

    Every employee starts with a jump to its manager. In each round an
    unresolved jump is extended by the jump of the employee it points to, so
    jump lengths double. A chain ending at a NULL manager is OK, one reaching
    an id not on file is DANGLING; jumps still unresolved once longer than
    the number of employees can only circle, so they are CYCLE."""
    emp = employees.select("employee_id", "manager_id")
    ids = emp.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_on_file")).distinct()
    start = emp.join(ids, "manager_id", "left")
    state = start.select(
        "employee_id",
        F.when(F.col("manager_id").isNotNull() & F.col("_on_file").isNotNull(), F.col("manager_id")).alias("anc"),
        F.when(F.col("manager_id").isNull(), F.lit("OK"))
        .when(F.col("_on_file").isNull(), F.lit("DANGLING")).alias("status"),
        F.when(F.col("manager_id").isNull(), F.col("employee_id")).alias("top"),
        F.when(F.col("manager_id").isNotNull() & F.col("_on_file").isNotNull(), F.lit(1))
        .otherwise(F.lit(0)).cast("long").alias("dist"),
    )
    state = _cut(state)
    n = state.count()
    while True:
        pending = state.filter(F.col("status").isNull() & (F.col("dist") <= F.lit(n))).limit(1).count()
        if pending == 0:
            break
        nxt = state.select(F.col("employee_id").alias("anc"), F.col("anc").alias("n_anc"),
                           F.col("status").alias("n_status"), F.col("top").alias("n_top"),
                           F.col("dist").alias("n_dist"))
        stepped = state.join(nxt, "anc", "left")
        open_ = F.col("status").isNull() & (F.col("dist") <= F.lit(n))
        state = _cut(stepped.select(
            "employee_id",
            F.when(open_, F.col("n_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(open_, F.col("n_status")).otherwise(F.col("status")).alias("status"),
            F.when(open_, F.col("n_top")).otherwise(F.col("top")).alias("top"),
            F.when(open_, F.col("dist") + F.col("n_dist")).otherwise(F.col("dist")).alias("dist"),
        ))
    status = F.coalesce(F.col("status"), F.lit("CYCLE"))
    return state.select(
        "employee_id",
        F.when(status == F.lit("CYCLE"), F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(status == F.lit("OK"), F.col("top")).cast("long").alias("top_manager_id"),
        status.alias("status"),
    )


def customer_links(customers: DataFrame) -> DataFrame:
    """(customer_id, link) pairs: normalized email and phone values.

    Email is trimmed of spaces and lower-cased, ignored when blank; phone is
    reduced to digits, ignored under 10 digits."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    links = F.array(
        F.when(email.isNotNull() & (email != F.lit("")), F.concat(F.lit("e:"), email)),
        F.when(F.length(phone) >= 10, F.concat(F.lit("p:"), phone)),
    )
    return (customers.select("customer_id", F.explode(F.array_compact(links)).alias("link"))
            .filter(F.col("customer_id").isNotNull()).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``edges`` (a, b); a
    component is named after its smallest node.

    Alternating star contraction: first each node's larger neighbours are
    linked to the smallest node around it, then each node's smaller neighbours.
    Both steps keep components intact and bring every node closer to the
    smallest, in a number of rounds that grows with the logarithm of the
    longest chain. Links of a node with very many neighbours are spread out."""
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = _cut(edges.filter(F.col("a") != F.col("b")).select(high, low).distinct())
    state = _fingerprint(links)
    while True:
        total = 2 * state[0]
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        least = least.withColumn("m", F.least("a", "m"))
        outer = _cut(lookup(both.filter(F.col("b") > F.col("a")), least, "a", total)
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        inner = outer.groupBy("a").agg(F.min("b").alias("m"))
        moved = outer.join(inner, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
        links = _cut(moved.unionByName(inner).distinct().withColumnRenamed("m", "b"))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Connected groups of customers sharing an email or phone, directly or
    through a chain; one row per customer in a group of two or more.

    Every customer of a shared value is linked to the value's smallest
    customer id, so a value held by many customers gives one link each."""
    links = _cut(customer_links(customers))
    first = links.groupBy("link").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = lookup(links, first.filter(F.col("n") > 1), "link", links.count())
    groups = connected_components(shared.filter(F.col("first").isNotNull())
                                  .select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
