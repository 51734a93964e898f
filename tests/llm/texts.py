"""Made-up texts for the tests, and plain versions of the definitions."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, component_id long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(count, seed=0, vocabulary=4000):
    """Random words that mean nothing."""
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(count))


def rows():
    """Documents with shared passages, copies, ties, odd white space, nulls, and columns named like results."""
    passage, base = made_up(60, 1), made_up(300, 2).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 150, 290)]
    texts = [
        made_up(200, 3), f"{made_up(80, 4)} {passage} {made_up(30, 5)}", f"{passage}\n{made_up(90, 6)}", made_up(200, 3),
        " ".join(base), *near, "", None, " \t\n", "one", "ONE", "two words", passage.upper(), made_up(20_000, 7),
        " ".join(made_up(49, 1).split() + ["other"]), "a\x0bb\x0cc d \U0001f600 été", "the same line\n" * 40, passage, passage,
    ]
    return [(i, text, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, -1, -2) for i, text in enumerate(texts)]
