"""Find-or-create customers for a batch of contacts (order contacts and loyalty sign-ups).

Rules, applied to contacts in ``(created, contact_id)`` order as if one at a time:

* An order contact matches a customer by email (trimmed, lower-cased); without an email it has
  no customer. An online order with a phone overwrites the customer's phone.
* A sign-up needs a name. It matches by email, else by phone; a given birthday overwrites the
  customer's. Every signed-up customer is enrolled once.
* A contact that matches nobody creates a customer with its name, email and phone.
* Among several customers with one email or phone, the first (lowest id) wins; customers created
  in this batch come after the existing ones, in contact order. Phone overwrites apply to the
  next batch.

Matching is not transitive (a sign-up matched by phone does not give its email to the
customer), so the batch is resolved in rounds instead of by connected components. A round takes
every contact whose answer no earlier pending contact can change:

* A contact whose email is held by a customer is matched to it.
* A sign-up whose phone is held creates nobody. It is matched by phone, once no earlier pending
  contact could still create a customer with its email.
* Any other contact creates a customer if it is the first pending one that could with its email,
  and for sign-ups with its phone. Order contacts never look at phones, so they never wait for one.

The earliest pending contact always qualifies. However many contacts share one phone or one email,
a few rounds settle them. Each round is a few joins keyed by email or phone, over the keys of this
batch only; its decisions and the updated key tables are written to the job's work folder under
``spark.checkpoint.dir`` and read back, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import has_text, norm_email, strip_ws
from proofbox.functions.ranking import global_rank
from proofbox.session import new_work_dir
from proofbox.sources.tables import Tables

CONTACT_SCHEMA = ("contact_id long, kind string, channel string, name string, email string, "
                  "phone string, birthday date, created timestamp")
ORDER, SIGNUP = "order", "signup"


def _phone(c: str) -> Column:
    p = strip_ws(c)
    return F.when(F.length(p) > 0, p)


def _first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Lowest order key among ``df`` rows per non-null ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("ord").alias(f"_first_{key}"))


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the job's work folder and read it back, cutting the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def resolve_customers(t: Tables, contacts: DataFrame) -> dict[str, DataFrame]:
    """Returns ``resolved`` (every contact with customer_id and how it was resolved),
    ``new_customers``, ``customers`` (after phone and birthday overwrites) and
    ``new_members``."""
    spark = t.spark
    c = contacts.select(
        "contact_id", "kind", "channel", "name", "birthday", "created",
        norm_email("email").alias("email_n"),
        F.when(F.col("kind") == SIGNUP, _phone("phone")).alias("phone_n"),
        _phone("phone").alias("phone_k"), "phone")
    c = global_rank(c, [F.col("created").asc_nulls_last(), F.col("contact_id").asc()], "ord")
    skipped = c.filter((F.col("kind") == SIGNUP) & ~has_text("name")).select(
        "contact_id", F.lit(None).cast("long").alias("customer_id"), F.lit("skipped").alias("how"))
    no_email = c.filter((F.col("kind") == ORDER) & F.col("email_n").isNull()).select(
        "contact_id", F.lit(None).cast("long").alias("customer_id"),
        F.lit("no_customer").alias("how"))
    pending = c.filter(((F.col("kind") == SIGNUP) & has_text("name"))
                       | ((F.col("kind") == ORDER) & F.col("email_n").isNotNull()))

    # Known customers by key: existing ones by lowest id (rank 0 keeps them ahead of new ones).
    cust = t.customers
    known_email = (cust.select(norm_email("email").alias("email_n"), "id").dropna()
                   .groupBy("email_n").agg(F.min(F.struct(F.lit(0).alias("new"), F.col("id").alias("k")))
                                           .alias("_by")))
    known_phone = (cust.select(_phone("phone").alias("phone_n"), "id").dropna()
                   .groupBy("phone_n").agg(F.min(F.struct(F.lit(0).alias("new"), F.col("id").alias("k")))
                                           .alias("_by")))
    work = new_work_dir(spark, "resolve-customers")
    rounds: list[DataFrame] = []
    pending = _saved(pending, f"{work}/pending")
    known_email = _saved(known_email.join(pending, "email_n", "left_semi"), f"{work}/email-0")
    known_phone = _saved(known_phone.join(pending, "phone_n", "left_semi"), f"{work}/phone-0")
    n = 0
    while not pending.isEmpty():
        n += 1
        by_email = pending.join(known_email, "email_n", "left")
        open_ = by_email.filter(F.col("_by").isNull())
        signup, by_phone = F.col("kind") == SIGNUP, F.col("_by_phone")
        rest = (by_email.join(known_phone.withColumnRenamed("_by", "_by_phone"), "phone_n", "left")
                .join(_first_per_key(open_, "phone_k"), "phone_k", "left"))
        # A customer that a later contact creates is not there yet; one that an earlier pending
        # contact could create would come before those created later.
        held = F.coalesce(signup & ((by_phone["new"] == 0) | ((by_phone["k"] < F.col("ord")) & (
            F.col("_first_phone_k") > by_phone["k"]))), F.lit(False))
        rest = rest.withColumn("_held", held)
        rest = rest.join(_first_per_key(rest.filter(F.col("_by").isNull() & ~F.col("_held")), "email_n"), "email_n", "left")
        email_free = F.col("email_n").isNull() | F.coalesce(F.col("_first_email_n") >= F.col("ord"), F.lit(True))
        phone_free = ~signup | F.col("phone_k").isNull() | (F.col("ord") == F.col("_first_phone_k"))
        how = (F.when(F.col("_by").isNotNull(), F.lit("matched_email"))
               .when(F.col("_held") & email_free, F.lit("matched_phone"))
               .when(~F.col("_held") & email_free & phone_free, F.lit("created")))
        ref = F.when(F.col("_by").isNotNull(), F.col("_by")).when(F.col("_held") & email_free, by_phone)
        decided = _saved(rest.select(*pending.columns, how.alias("how"), ref.alias("ref")),
                         f"{work}/round-{n}")
        rounds.append(decided.filter(F.col("how").isNotNull()))
        made = decided.filter(F.col("how") == "created")
        new_ref = F.struct(F.lit(1).alias("new"), F.col("ord").alias("k"))
        known_email = _saved(known_email.unionByName(
            made.filter(F.col("email_n").isNotNull()).select("email_n", new_ref.alias("_by")))
            .groupBy("email_n").agg(F.min("_by").alias("_by")), f"{work}/email-{n}")
        # Any contact's phone becomes a phone key of the customer it creates.
        known_phone = _saved(known_phone.unionByName(
            made.filter(F.col("phone_k").isNotNull()).select(F.col("phone_k").alias("phone_n"),
                                                            new_ref.alias("_by")))
            .groupBy("phone_n").agg(F.min("_by").alias("_by")), f"{work}/phone-{n}")
        pending = decided.filter(F.col("how").isNull()).drop("how", "ref")

    decided_all = rounds[0] if rounds else pending.select(
        *pending.columns, F.lit(None).cast("string").alias("how"),
        F.lit(None).cast("struct<new:int,k:bigint>").alias("ref"))
    for r in rounds[1:]:
        decided_all = decided_all.unionByName(r)
    all_makers = decided_all.filter(F.col("how") == "created")
    top = cust.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    new_ids = global_rank(all_makers.select("ord"), [F.col("ord").asc()], "_pos").crossJoin(top) \
        .select("ord", (F.col("_top") + F.col("_pos")).alias("new_id"))
    made = all_makers.join(new_ids, "ord")
    matched = decided_all.filter(F.col("how") != "created").select("contact_id", "ref", "how")
    matched = (matched.join(new_ids, F.col("ref.k") == new_ids["ord"], "left")
               .select("contact_id", F.when(F.col("ref.new") == 1, F.col("new_id"))
                       .otherwise(F.col("ref.k")).alias("customer_id"), "how"))
    resolved = (matched.unionByName(made.select("contact_id", F.col("new_id").alias("customer_id"),
                                                F.lit("created").alias("how")))
                .unionByName(skipped).unionByName(no_email))
    resolved = contacts.select("contact_id", "kind").join(resolved, "contact_id")

    new_customers = made.select(F.col("new_id").alias("id"), F.col("name"),
                                F.coalesce("email_n", F.lit("")).alias("email"),
                                F.coalesce(strip_ws("phone"), F.lit("")).alias("phone"),
                                F.lit("").alias("address"), "birthday",
                                F.when(F.col("kind") == SIGNUP, F.lit("Loyalty sign-up"))
                                .otherwise(F.lit("Online order")).alias("notes"),
                                F.lit("").alias("processor_ref"), "created")
    # Overwrites: the latest online-order phone and the latest sign-up birthday per customer.
    r = resolved.join(c.select("contact_id", "channel", "phone", "birthday", "created", "ord"), "contact_id")
    phones = (r.filter((F.col("kind") == ORDER) & (F.col("channel") == "online")
                       & F.col("customer_id").isNotNull() & has_text("phone"))
              .groupBy("customer_id").agg(F.max_by(strip_ws("phone"), "ord").alias("_phone")))
    bdays = (r.filter((F.col("kind") == SIGNUP) & F.col("birthday").isNotNull()
                      & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.max_by("birthday", "ord").alias("_bday")))
    everyone = cust.unionByName(new_customers.select(*cust.columns))
    updated = (everyone.join(phones, everyone["id"] == phones["customer_id"], "left").drop("customer_id")
               .join(bdays, everyone["id"] == bdays["customer_id"], "left").drop("customer_id"))
    updated = updated.select(*[
        F.coalesce("_phone", "phone").alias("phone") if col == "phone"
        else F.coalesce("_bday", "birthday").alias("birthday") if col == "birthday"
        else F.col(col) for col in cust.columns])
    members = t.loyalty_members
    signed = r.filter((F.col("kind") == SIGNUP) & F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("created").alias("joined_at")).join(members.select("customer_id"), "customer_id", "left_anti")
    mtop = members.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    new_members = global_rank(signed, [F.col("customer_id").asc()], "_pos").crossJoin(mtop).select(
        (F.col("_top") + F.col("_pos")).alias("id"), "customer_id",
        "joined_at", F.lit(0).alias("points"),
        F.lit("member").alias("tier"), F.lit("qr").alias("source"))
    return {"resolved": resolved, "new_customers": new_customers, "customers": updated,
            "new_members": new_members}

