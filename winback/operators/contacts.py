"""Accounts that belong to the same person or household."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.text import stripped
from winback.operators.frames import splittable
from winback.session import reliable_checkpoint


def shared_contacts(users: DataFrame) -> DataFrame:
    """Links ``user_id`` to ``other``, the smallest user with the same email address or phone number.

    Addresses are compared without outer white space and ignoring the case of A-Z, numbers by their
    digits. Nothing is linked by a null or by a value of which nothing is left.
    """
    email = F.translate(stripped("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = (users.select("user_id", F.explode(F.array(F.struct(F.lit("email").alias("kind"), email.alias("value")),
                                                          F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("c"))
                .where("c.value != ''").select("user_id", "c.kind", "c.value"))
    smallest = contacts.groupBy("kind", "value").agg(F.min("user_id").alias("other"))
    return contacts.join(splittable(smallest), ["kind", "value"]).where(F.col("user_id") > F.col("other")).select("user_id", "other").distinct()


def joined_groups(links: DataFrame) -> DataFrame:
    """``user_id`` and ``other``, the smallest user of the group, for all others that links connect.

    Takes links from larger to smaller users. Each step first links the larger neighbours of every
    user to the smallest user next to it, then does the same with the smaller neighbours. Distances
    shrink by a factor each time, so long chains take few steps. Smallest neighbours are found by a
    grouping and joined back, so no task holds all links of a much linked user.
    """
    links = reliable_checkpoint(links)
    while True:
        both = links.union(links.select("other", "user_id"))
        lowest = both.groupBy("user_id").agg(F.min("other").alias("lowest"))
        larger = (both.where(F.col("other") > F.col("user_id")).join(splittable(lowest), "user_id")
                  .select(F.col("other").alias("user_id"), F.least("user_id", "lowest").alias("other")).distinct())
        lowest = larger.groupBy("user_id").agg(F.min("other").alias("lowest"))
        smaller = (larger.join(splittable(lowest), "user_id").where(F.col("other") > F.col("lowest"))
                   .select(F.col("other").alias("user_id"), F.col("lowest").alias("other")))
        after = reliable_checkpoint(smaller.union(lowest).distinct())
        if after.count() == links.count() and after.join(links, ["user_id", "other"], "left_anti").isEmpty():
            return after
        links = after


def contact_groups(users: DataFrame) -> DataFrame:
    """Each user's group: ``group_id``, its smallest user, and ``group_size``.

    A group is all users connected by shared email addresses or phone numbers, directly or through
    others. A user without such links is a group of one.
    """
    members = joined_groups(shared_contacts(users))
    sizes = members.groupBy(F.col("other").alias("group_id")).agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return (users.select("user_id").distinct().join(members, "user_id", "left")
            .select("user_id", F.coalesce("other", "user_id").alias("group_id")).join(splittable(sizes), "group_id", "left")
            .select("user_id", "group_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")))
