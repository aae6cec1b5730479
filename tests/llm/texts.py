"""Small made-up texts for the corpus tests, odd ones among them."""

import random
import re

TEXTS = "doc_id long, text string, source string, extra string"


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def rows(seed=1, n=60):
    """Random prose with copies, a shared passage, long, empty, blank and NULL texts, and one source with most rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéüЖ漢", k=rng.randint(1, 6))) for _ in range(150)]
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    shared = prose(50)
    texts = [prose(rng.randint(1, 90)) for _ in range(n)]
    texts += [f"{prose(20)} {shared}\n{prose(5)}" for _ in range(5)] + [texts[0]] * 4 + [shared, "Aa aA " * 60, prose(3000)]
    texts += ["", None, " \n\t ", "x", "word joined\x85too\x1cand on", "a\n\na\nA\n", "#*$ %&| <>" * 9, "y" * 3000]
    return [(i * 7 % 101 + 100 * (i // 101), t, None if i % 17 == 3 else f"s{max(0, i % 9 - 4)}", "e") for i, t in enumerate(texts)]
