"""Tickets that the kitchen reads: what to cook, with ingredients by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import MISSING_SPELLINGS, id_list
from orderlens.sources.tables import read_table


def menu_by_name(items: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each menu item with the ingredient ids of its recipe, and all ingredients twice: in order of id and of name.

    The menu and the list of ingredients are short, so a line can carry both and
    needs not be taken apart to look names up.
    """
    one = F.lit(1).alias("one")
    id_and_name = F.struct(F.col("ingredient_id").alias("id"), F.col("ingredient_name").alias("name"))
    name_and_id = F.struct(F.col("ingredient_name").alias("name"), F.col("ingredient_id").alias("id"))
    known = ingredients.groupBy(one).agg(
        F.sort_array(F.collect_list(id_and_name)).alias("by_id"), F.sort_array(F.collect_list(name_and_id)).alias("by_name")
    )
    listed = items.select("item_id", "item_name", one).join(known, "one", "left").drop("one")
    return listed.join(recipes.select("item_id", id_list("ingredients").alias("recipe")), "item_id", "left")


def kitchen_tickets(lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One row per line: the item with its changes, and what it then holds; both NULL if the item is unknown.

    Ids that name no ingredient are ignored.  An ingredient of the recipe that is ordered
    as an extra too counts twice.  Every task gets the menu, so lines stay where they are
    read and an item that is ordered often takes no task for itself.
    """
    def part(label: str, ids: str) -> Column:
        names = F.transform(F.filter("by_id", lambda i: F.array_contains(ids, i["id"])), lambda i: i["name"])
        return F.when((F.size(ids) > 0) & (F.size(names) > 0), F.concat(F.lit(label), F.array_join(names, ", "))).otherwise("")

    nothing = F.array().cast("array<bigint>")

    def changes(c: str) -> Column:
        return F.when(F.col(c).isNull() | F.col(c).isin(*MISSING_SPELLINGS), nothing).otherwise(id_list(c)).alias(c)

    def joined(names: Column) -> Column:
        return F.coalesce(F.array_join(names, ", "), F.lit(""))

    menu = menu_by_name(items, recipes, ingredients).withColumn("recipe", F.coalesce("recipe", nothing))
    standard = F.transform(F.filter("by_name", lambda i: F.array_contains("recipe", i["id"])), lambda i: i["name"])
    parsed = lines.join(F.broadcast(menu.withColumn("standard", joined(standard))), "item_id", "left").select(
        "order_id", "item_id", "item_name", "by_id", "by_name", "recipe", "standard",
        changes("exclusions").alias("without"), changes("extras").alias("extra"),
    )
    # Most lines change nothing, and then hold what the menu says.
    changed = (F.size("without") > 0) | (F.size("extra") > 0)
    held = parsed.withColumn("base", F.when(changed, F.array_except("recipe", "without")))
    used = F.filter("by_name", lambda i: F.array_contains("base", i["id"]) | F.array_contains("extra", i["id"]))
    both = F.array_intersect("base", "extra")
    contents = F.transform(used, lambda i: F.concat(F.when(F.array_contains(both, i["id"]), "2x ").otherwise(""), i["name"]))
    ticket = F.concat("item_name", part(" - Exclude ", "without"), part(" - Extra ", "extra"))
    on_menu = F.col("item_name").isNotNull()
    return held.select(
        "order_id", "item_id", F.when(on_menu, ticket).alias("ticket"),
        F.when(on_menu, F.when(changed, joined(contents)).otherwise(F.col("standard"))).alias("contents"),
    )


def kitchen_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered unit as a ticket that the kitchen can read."""
    return kitchen_tickets(*[read_table(spark, data_dir, t) for t in ("order_lines", "menu_items", "item_recipes", "ingredients")])
