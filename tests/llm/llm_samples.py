"""Made-up texts and plain reference functions for the corpus tests."""

import random
import re



def words(text):
    """Words between ASCII white space, found independently of the library."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub(r"[A-Z]", lambda m: m.group().lower(), text or "")


def made_up_texts():
    """Invented texts with near copies, shared passages, odd white space and edge cases."""
    rng = random.Random(5)
    vocabulary = ["of", "the", "and", "Straße", "ñandú", *[f"w{i}" for i in range(300)]]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = prose(45), prose(400).split(" ")
    texts = [None, "", " \n\t ", "one", "One two", "one two\n", "a  b   c \n\n d e \x1c f", prose(20_000)]
    texts += [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [prose(30) + "\n" + shared + " " + prose(rng.randint(0, 40)) for _ in range(12)]
    for _ in range(30):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(base).upper(), "中文 text <|endoftext|> 12 ՘x", shared + " " + shared, "x " * 500]
    texts += rng.choices(texts[8:], k=20)
    return texts


def by_id(frame, key="doc_id"):
    """Rows of a result by id."""
    rows = [r.asDict() for r in frame.collect()]
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
