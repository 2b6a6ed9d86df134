"""Synthetic filler text for the training examples of the default models."""

from random import Random

SYLLABLES = "ba de fi go ku la me ni or pu ra se ti un ve wo xa yl zu sch é ö ñ".split()
# Common function words in English, German, French and Spanish.
FUNCTION_WORDS = """the of and to a in is it that for with on as at by from was this my your our me
    or der die und das ist mit von den am le la les et de du est un une el los y en por""".split()


def generate_word(rng: Random) -> str:
    """Generate a random word of one to four syllables."""
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def generate_words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate a lowercase string that mixes function words and synthetic words."""
    return " ".join(
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.45 else generate_word(rng)
        for _ in range(rng.randint(min_words, max_words))
    )
