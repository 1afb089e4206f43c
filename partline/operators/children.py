"""Child documents from a change log whose rows have a key of several columns.

A document's id joins the key columns, and its parent is another column.  Either
can change, which moves the document: the old one goes and the new one is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partline.functions.json import changed_keys, json_object, json_string
from partline.operators.changes import Rule

# Notes of a product, one for each title.
NOTE_RULE = Rule("notes", "notes", ("id", "title"), parent="pid", renames={"title": "es_title", "mylist": "es_mylist"},
                 lists=("mylist",), whitelist=("title", "content", "mylist"))


def document_types(rule: Rule) -> dict[str, str]:
    """Columns of a rule's documents and their types."""
    own = {rule.renames.get(c, c): "array<string>" if c in rule.lists else "string" for c in rule.whitelist}
    return {"doc_id": "string", "parent": "string"} | own


def _id(image: Column, rule: Rule) -> Column:
    """The key columns joined with colons; null if one is null."""
    parts = [json_string(image, name) for name in rule.id_columns]
    return F.concat(parts[0], *[x for part in parts[1:] for x in (F.lit(":"), part)])


def child_actions(changes: DataFrame, rule: Rule = NOTE_RULE) -> tuple[DataFrame, DataFrame]:
    """``(actions, rejects)`` of changes ``(seq, op, before, after)``.

    Actions are those that ``apply_actions`` takes, keyed by ``doc_id``.  An
    update that changes the id or the parent is a delete and an index; others
    carry the names of the changed document columns.  A change is rejected if an
    image that it needs is missing, no JSON object, or lacks a key column or the
    parent.  Rows equal in ``seq`` count once.
    """
    op = F.col("op")
    p = changes.dropDuplicates(["seq"]).withColumn("b", json_object("before")).withColumn("a", json_object("after"))
    for side in "ba":
        p = p.withColumn(f"{side}_id", _id(F.col(side), rule)).withColumn(f"{side}_parent", json_string(F.col(side), rule.parent))
    reason = F.when(~op.isin("insert", "update", "delete"), "unknown_op")
    for side, name, ops in (("b", "before", ("update", "delete")), ("a", "after", ("insert", "update"))):
        needed = op.isin(*ops)
        reason = (reason.when(needed & F.col(name).isNull(), f"missing_{name}").when(needed & F.col(side).isNull(), f"bad_{name}")
                  .when(needed & (F.col(f"{side}_id").isNull() | F.col(f"{side}_parent").isNull()), "missing_key"))
    p = p.withColumn("reason", reason)
    rejects = p.where("reason is not null").select("seq", "op", "before", "after", "reason")

    renamed = F.create_map(*[F.lit(x) for c in rule.whitelist for x in (c, rule.renames.get(c, c))])
    changed = F.transform(changed_keys(F.col("b"), F.col("a")), lambda c: F.coalesce(F.try_element_at(renamed, c), c))

    def act(sub: int, action: str, key: str, names: Column | None = None) -> Column:
        names = F.lit(None) if names is None else names
        return F.struct(F.lit(sub).alias("sub_seq"), F.lit(action).alias("action"), F.col(key).alias("_key"),
                        names.cast("array<string>").alias("changed"))

    moved = (F.col("b_id") != F.col("a_id")) | (F.col("b_parent") != F.col("a_parent"))
    plan = (F.when(op == "insert", F.array(act(0, "index", "a_id"))).when(op == "delete", F.array(act(0, "delete", "b_id")))
            .when(moved, F.array(act(0, "delete", "b_id"), act(1, "index", "a_id")))
            .otherwise(F.array(act(0, "update", "a_id", changed))))
    values = [json_string(F.col("a"), c) for c in rule.whitelist]
    values = [F.split(v, ",", -1) if c in rule.lists else v for c, v in zip(rule.whitelist, values)]
    own = [v.alias(rule.renames.get(c, c)) for c, v in zip(rule.whitelist, values)]
    actions = p.where("reason is null").select("seq", F.inline(plan), F.col("a_parent").alias("parent"), *own)
    return actions.select("_key", "seq", "sub_seq", "action", "changed", F.col("_key").alias("doc_id"),
                          *[c for c in document_types(rule) if c != "doc_id"]), rejects
