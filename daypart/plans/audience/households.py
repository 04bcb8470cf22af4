"""Households and friend groups: gamers linked, directly or transitively, by shared IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypart.functions.ip import ip_to_int
from daypart.operators.components import connected_components
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import salted_join
from daypart.session import checkpoint_to_shared_dir


def build_shared_address_edges(login_ips: DataFrame, max_logins: int) -> DataFrame:
    """Build edges ``a``-``b`` between logins that share a private address, from distinct login and address pairs.

    An address counts as private if at most ``max_logins`` use it. Each login is linked only to the address's
    smallest login, which gives the same connected components as linking all pairs.
    """
    parsed = login_ips.select("user_login", ip_to_int("ip_address").alias("ip")).filter(
        F.col("ip").isNotNull()
    )
    ip_window = Window.partitionBy("ip")
    # ``max_logins + 1`` logins are enough to classify an address as public. Spark also applies this rank limit
    # before the shuffle, so a busy gateway's logins are never all sent to one task.
    rank = F.row_number().over(ip_window.orderBy("user_login"))
    capped_logins = parsed.withColumn("rank", rank).filter(
        F.col("rank") <= max_logins + 1
    )
    return (
        capped_logins.select(
            F.col("user_login").alias("a"),
            F.min("user_login").over(ip_window).alias("b"),
            F.count("*").over(ip_window).alias("logins"),
        )
        .filter((F.col("logins") <= max_logins) & (F.col("a") != F.col("b")))
        .drop("logins")
    )


def group_logins_by_address(events: DataFrame, max_logins: int) -> DataFrame:
    """Return each login with its group's smallest login and size. A login with no edges is a group of one."""
    login_ips = (
        events.filter(F.col("user_login").isNotNull())
        .select("user_login", "ip_address")
        .distinct()
    )
    login_ips = checkpoint_to_shared_dir(login_ips)
    components = connected_components(
        build_shared_address_edges(login_ips, max_logins)
    ).toDF("user_login", "component")
    members = checkpoint_to_shared_dir(
        login_ips.select("user_login")
        .distinct()
        .join(never_broadcast(components), "user_login", "left")
        .withColumn("component", F.coalesce("component", "user_login"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_login").alias("group_login"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], "inner").drop("component")
