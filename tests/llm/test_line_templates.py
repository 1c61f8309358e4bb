import random
from collections import defaultdict

from lakeforge.llm import line_templates as L


def brute(texts):
    """Kept lines of each text: templates by comparing the tokens themselves. Texts have no numbers; ids ascend."""
    docs, templates = defaultdict(list), defaultdict(dict)
    for doc, text in enumerate(texts):
        for line in text.split("\n"):
            docs[line].append(doc)
    for line, held in docs.items():
        words, step = line.split(), len(line.split()) // 8
        if step:
            for k in range(3, len(words) - step, step):
                template = (len(words), k, *words[:k], None, *words[k + 2 * step:])
                templates[template][line] = min(held)
    first = {line: min(held) for line, held in docs.items() if len(set(held)) > 1}
    for lines in templates.values():
        if len(set(lines.values())) >= L.FIELD_DOCUMENTS:
            for line in lines:
                first[line] = min(first.get(line, len(texts)), *lines.values())
    return ["\n".join(line for line in text.split("\n") if first.get(line, doc) == doc) for doc, text in enumerate(texts)]


def test_lines_left_equal_those_of_plain_comparison(spark):
    rng = random.Random(8)
    word = lambda n=30: f"w{chr(97 + rng.randrange(n) % 26)}{chr(97 + rng.randrange(n) // 26)}"
    fixed = [[word() for _ in range(n)] for n in (4, 8, 9, 12, 17, 33, 70)]
    texts = []
    for _ in range(90):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(fixed))
            if rng.random() < 0.7:
                at = rng.randrange(len(words))
                words[at:at + 2] = [word(600) for _ in words[at:at + 2]]
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    got = {r.doc_id: r.text for r in L.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(brute(texts)))
    assert sum(a != b for a, b in zip(texts, brute(texts))) > 20


def test_only_fields_with_many_values_are_variable(spark):
    long = [[f"word{chr(97 + k % 26)}{side if k % 16 else 'same'}" for k in range(200)] for side in ("x", "y")]
    names = "Ada Ben Cleo Dora Emil Fay Gus Hana Ivo Jo Kim Lea Max Nia Otto Pia Quin Rosa Sam Tess".split()
    texts = ["This mushroom is edible.", "This mushroom is poisonous.", *map(" ".join, long)]
    texts += [f"{name} writes here.\nThis page was last edited by {name} {name}son for the club" for name in names]
    got = {r.doc_id: r.text for r in L.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[k] for k in range(5)] == texts[:5]
    assert [got[k + 4] for k in range(1, 20)] == [f"{name} writes here." for name in names[1:]]


def test_pipeline_stages_keep_columns_of_any_name(spark, sf):
    import corpus_pipeline as pipeline

    names = ["row_number", "n_lines", "n_dropped", "text_hash", "document", "digest"]
    lines = [f"line {chr(97 + k)} of its own\nthe same line in all of them" for k in range(4)]
    docs = spark.createDataFrame([(k, text, *names) for k, text in enumerate(lines + lines[:1])],
                                 ["doc_id", "text", *names])
    for _, stage in pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf)
        assert docs.columns == ["doc_id", "text", *names]
    rows = docs.orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in rows] == [tuple(names)] * 4
    assert [r.text for r in rows] == [lines[0], *(text.split("\n")[0] for text in lines[1:])]
