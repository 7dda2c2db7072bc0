import random


def prose(seed, words):
    """Made-up text of random syllables."""
    r = random.Random(seed)
    text = " ".join("".join(r.choice(["ka", "lo", "mi", "ten", "é", "sur"]) for _ in range(r.randint(1, 4))) for _ in range(words))
    return ". ".join(text[i:i + 70] for i in range(0, len(text), 70))
