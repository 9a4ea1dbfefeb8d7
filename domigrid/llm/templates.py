"""Generate synthetic labelled text from templates to train taggers when no labelled data exists.

In a template, ``{slot}`` expands recursively from a mapping of templates, and ``{kind=slot}`` also
labels the expansion as a span. ``{9:4}`` generates four random digits and ``{a:3-8}`` three to
eight random letters; see ``ALPHABETS`` for the other character classes.
"""

import random
import re
import string
from collections.abc import Mapping, Sequence

from domigrid.llm.crf import Example

ALPHABETS = {
    "9": string.digits,
    "a": "aaabcddeeeefghhiiijkllmnnnooopqrrrssstttuuvwxyzéñöü",
    "l": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": string.ascii_uppercase + string.digits,
    "z": string.ascii_lowercase + string.digits,
    "Z": string.ascii_letters + string.digits,
    "B": string.ascii_letters + string.digits + "+/",
    "!": "!#$%&*",
}

# Common English, German, French and Spanish words.
COMMON_WORDS = """the of and to in a is that it for as was with on by at from this are be or an not
    we you he she they i my your our his her der die das und ein eine mit von zu ist nicht den le la
    les de des du et un une est pour dans el los las y en que con por es no se del""".split()

# Negative examples: ordinary prose with titles, numbers and noise that a tagger must not label.
PROSE_SLOTS = {
    "common": COMMON_WORDS,
    "Common": [word.capitalize() for word in COMMON_WORDS],
    "word": ["{common}", "{common}", "{a:1-5}", "{a:3-9}", "{a:3-12}", "{a:6-26}"],
    "Word": ["{A:1}{a:0-4}", "{A:1}{a:3-9}", "{A:1}{a:5-22}", "{Common}"],
    "words": [
        "{word}",
        "{word} {word}",
        "{word} {word} {word}",
        "{word}, {word} {word}",
    ],
    "stop": [".", ".", ".", ".", ".", "?", "!", ""],
    "debris": [
        "{word}{!:1-4}",
        "{word}{!:1-4}",
        "{A:2-18}!",
        "{A:2-12}.!",
        "{Word}{stop}{!:1-4}",
        "{word} |",
        "{word}",
        "is{!:1-4}",
    ],
    "echoes": ["{echo} {echo} {echo} {echo} {echo}"],
    "figure": [
        "{9:1-4}",
        "{9:5-19}",
        "{9:1-2}.{9:1-2}",
        "{9:1-3}.{9:1-3}.{9:1-3}",
        "19{9:2}",
        "{9:2}%",
        "20{9:2}-0{9:1}-1{9:1}",
        "{9:2}/{9:2}/20{9:2}",
        "{9:1-3},{9:3}",
        "${9:1-3}.{9:2}",
        "{9:2}:{9:2}",
        "19{9:2}-20{9:2}",
        "({9:1-4})",
        "{9:3}.{9:3}.{9:1-3}.{9:1-3}",
        "{9:4} {9:4} {9:4} {9:4}",
        "{A:2-4}",
        "{A:2} {A:2}-{A:2} {9:1}.{9:1}",
        "https://{l:3-9}.com/{l:3-9}/{9:1-6}",
        "www.{l:3-9}.org",
        "{l:3-9}.{l:2-4}",
    ],
    "title": [
        "the {Word} {Word}",
        "the {A:2-4} {Word} {Word} {Word}",
        "in {Word}",
        "of {Word}",
        "the {Word} {Word}, {Word} {figure}",
        "der {Word}",
        "die {Word}",
        "{word} {Word}",
    ],
    "prose": [
        "{Word} {words} {words}{stop}",
        "{Word} {words} {words} {words}{stop}",
        "{Word}{stop}",
        "{Word} {words}{stop}",
        "{Word}, {words}{stop}",
        "{Word} {words} {figure} {words}{stop}",
        "{Word} {words} {figure}{stop}",
        "{Word} {words} {title} {words}{stop}",
        "{Word} {words} {title}{stop}",
        "{debris} {debris} {debris} {debris} {debris} {debris}",
        "{Word} | {Word} | {Word}",
        "{Word} {Word} {Word} {Word}",
        "{Word} {Word} {words}{stop}",
        "{echoes} {echoes} {echoes} {words}",
        "{echo} {words}{stop}",
        "{Word}: {words}",
        '{Word} {word} "{words}" {word}{stop}',
        "{Word} {word}'s {word}-{word} ({words}){stop}",
    ],
}

_SLOT_RE = re.compile(r"\{(?:(\w+)=)?([\w!]+)(?::(\d+)(?:-(\d+))?)?\}")


class _TemplateRenderer:
    """Renders the templates for one example. Slots in ``fixed_slots`` reuse their first value."""

    def __init__(self, slots: Mapping, fixed_slots: Sequence[str], rng: random.Random):
        self._slots = slots
        self._steady = dict.fromkeys(fixed_slots)
        self._chance = rng
        self.text, self.spans = "", []

    def write(self, template: str) -> None:
        cursor = 0
        for match in _SLOT_RE.finditer(template):
            self.text += template[cursor : match.start()]
            (kind, slot, min_len, max_len), start, cursor = (
                match.groups(),
                len(self.text),
                match.end(),
            )
            if min_len:
                length = self._chance.randint(int(min_len), int(max_len or min_len))
                self.text += "".join(self._chance.choices(ALPHABETS[slot], k=length))
            elif self._steady.get(slot):
                self.text += self._steady[slot]
            else:
                self.write(self._chance.choice(self._slots[slot]))
            if slot in self._steady:
                self._steady[slot] = self.text[start:]
            if kind:
                self.spans.append((kind, start, len(self.text)))
        self.text += template[cursor:]


def made_up_examples(
    slots: Mapping[str, Sequence[str]],
    n_examples: int,
    fixed_slots: Sequence[str] = (),
    seed: int = 0,
) -> list[Example]:
    """Generate examples by rendering the ``text`` slot using ``PROSE_SLOTS`` and ``slots``."""
    rng, examples = random.Random(seed), []
    slots = {
        **PROSE_SLOTS,
        "echo": ["{Word}", "{Word}", "{Word}{stop}", "{word}{stop}"],
        **slots,
    }
    for _ in range(n_examples):
        renderer = _TemplateRenderer(slots, ["echo", *fixed_slots], rng)
        renderer.write("{text}")
        examples.append(Example(renderer.text, renderer.spans))
    return examples


def extract_cue_tokens(slots: Mapping[str, Sequence[str]]) -> list[str]:
    """Return ASCII punctuation and the literal template text in ``slots`` and ``PROSE_SLOTS``."""
    templates = [
        template
        for choices in {**PROSE_SLOTS, **slots}.values()
        for template in choices
    ]
    return [
        string.punctuation,
        *(_SLOT_RE.sub(" ", template) for template in templates),
    ]
