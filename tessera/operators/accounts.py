"""Payroll login accounts and site users, changed in batches.

Uniqueness against the stored table is checked with equi semi joins, one
per key; a request clashing on either of two keys is found by two joins,
never by a join on an OR condition (which Spark would run as a nested
loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.batch import first_request, flag_present, form_rows, status_chain, with_new_ids


def _empty(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def add_accounts(accounts: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create accounts whose login is free (exact, case-sensitive match).

    Status, first that applies: empty_login, taken, duplicate_in_batch,
    added. New ids are ``TK`` + a marker + the request id, and a number if an
    account has that id.
    """
    forms = with_new_ids(form_rows(submissions, "add_account", ["login"]), "TK", accounts, "account_id")
    posts = flag_present(forms, accounts, "login", "taken")
    remaining = posts.withColumn("open", ~_empty("login") & ~F.col("taken"))
    ranked = first_request(remaining.withColumn("k", F.when(F.col("open"), F.col("login"))), ["k"])
    status = status_chain(
        (_empty("login"), "empty_login"),
        (F.col("taken"), "taken"),
        (~F.col("is_first"), "duplicate_in_batch"),
        otherwise="added",
    )
    outcomes = ranked.withColumn("status", status).select(
        "request_id", "login",
        F.when(F.col("status") == "added", F.col("new_id")).alias("account_id"),
        "status",
    )
    return apply_additions(accounts, outcomes), outcomes


def apply_additions(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with the ``added`` outcomes appended."""
    return accounts.unionByName(outcomes.where(F.col("status") == "added").select("account_id", "login"))


def delete_accounts(accounts: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every account with a requested login.

    Status, first that applies: empty_login, not_found, duplicate_in_batch,
    deleted; ``removed`` counts the accounts a deleted request removes.
    """
    posts = form_rows(submissions, "delete_account", ["login"])
    wanted = posts.select("login").where(~_empty("login")).distinct()
    counts = (
        accounts.select("login").join(wanted, "login", "left_semi")
        .groupBy("login").agg(F.count(F.lit(1)).alias("matches"))
    )
    judged = posts.join(counts, "login", "left")
    judged = first_request(judged.withColumn("k", F.when(F.col("matches").isNotNull(), F.col("login"))), ["k"])
    status = status_chain(
        (_empty("login"), "empty_login"),
        (F.col("matches").isNull(), "not_found"),
        (~F.col("is_first"), "duplicate_in_batch"),
        otherwise="deleted",
    )
    outcomes = judged.withColumn("status", status).select(
        "request_id", "login",
        F.when(F.col("status") == "deleted", F.col("matches")).otherwise(F.lit(0)).cast("bigint").alias("removed"),
        "status",
    )
    return apply_deletions(accounts, outcomes), outcomes


def apply_deletions(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts without those whose login a ``deleted`` outcome names."""
    gone = outcomes.where(F.col("status") == "deleted").select("login")
    return accounts.join(gone, "login", "left_anti").select(*accounts.columns)


def register_users(users: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register sign-ups when neither username nor email is taken.

    ``taken`` when either key equals a stored user's; among the rest, a
    request registers when it has the smallest ``request_id`` among the
    remaining requests with its username and also with its email. A null
    value clashes with nothing. Passwords are not carried.
    """
    posts = form_rows(submissions, "register_user", ["username", "email"])
    posts = flag_present(posts, users, "username", "u_taken")
    posts = flag_present(posts, users, "email", "e_taken")
    posts = posts.withColumn("taken", F.col("u_taken") | F.col("e_taken"))
    open_ = ~F.col("taken")
    posts = first_request(posts.withColumn("ku", F.when(open_, F.col("username"))), ["ku"], "first_u")
    posts = first_request(posts.withColumn("ke", F.when(open_, F.col("email"))), ["ke"], "first_e")
    status = status_chain(
        (F.col("taken"), "taken"),
        (~(F.col("first_u") & F.col("first_e")), "duplicate_in_batch"),
        otherwise="registered",
    )
    outcomes = posts.withColumn("status", status).select("request_id", "username", "email", "status")
    return apply_registrations(users, outcomes), outcomes


def apply_registrations(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users with the ``registered`` outcomes appended."""
    added = outcomes.where(F.col("status") == "registered").select("username", "email")
    return users.select("username", "email").unionByName(added)
