"""Edge-case Python source samples, many of them deliberately malformed."""

import inspect
import json.decoder
import random
import shlex
import string
import textwrap
import tomllib._parser

UNPARSEABLE = [
    "def (",
    'print "old"\n',
    "\ufeffx = 1\n",
    "x = 1\0\n",
    "if x:\n\ta = 1\n        b = 2\n",
    "x = " + "(" * 201 + ")" * 201 + "\n",
    "<<<<<<< ours\nx = 1\n=======\n",
    "x = " + "-" * 20_000 + "1\n",
    "x = a" + ".b" * 200_000 + "\n",
    "some prose\x0bon\x0cfour\u2028lines",
    "\u00a0\u2003\x1c",
]

PARSEABLE = [
    "",
    " \n\t\n",
    "# only a comment",
    "return 1\n",
    "# -*- coding: nonsense -*-\ns = 'é\\d'\n",
    "x = 1\r\nif x:\r\n    y = x + 1  # why\r\n\r\n",
    "x = 1\rif x: y = 2\r",
    "\x0c\ndef f():\n\x0c\n    return '\u2028'\n",
    "é = 'ü'; print(é, größe, '\\ud800' + '\\ud800')\n",
    "x = " + " + ".join(["a"] * 900) + "\n",
    "x = 0x" + "f" * 5000 + " + 1\n",
    "a = 1; b = {1: 2}; c = a[1:]\nif a: pass\nlambda: 0;\nprint(f'{a:>{b}} {{x}} :', (d := 1))\n",
    "x = 1 \\\n# after a backslash\ny = [\n    # inside\n    1,\n]\n",
    '"""One line."""\n"""Two\n\n   lines."""\n'
    '"""With\ncomment."""  # here\n"a" "b"\nb"c"\nf"d"\n"e";\n',
    "a = 1 + 1.0 + True + '1' + b'1' + x + y.x + f() + f() - -x\n",
    """
class Shape(Base if flag else object):
    sides = 3 if flat else 4
    def one(self): pass
    async def three(self, n=1 if a else 2):
        async for i in n:
            assert i and i or [j for j in i if j]
        def hidden():
            if n: pass
    class Inner:
        def unseen(self):
            while self: pass
if ready:
    @wrap(a or b)
    def conditional(x, /, y, *rest, z, **more):
        ''
        for i in x:
            pass
        else:
            def late(): pass
        try: pass
        except A: pass
        except B: pass
        else: pass
        try: pass
        except* C:
            if y: pass
        else: pass
        match x:
            case [first, *others] if first: pass
            case {"k": v, **extra}: pass
            case name if name: pass
            case _: pass
        match y:
            case 1 as one: pass
        return lambda q=a or b: {k: v for k in q if k if v for v in k}
class Single:
    def only(self):
        return 1 < self <= 3 and not self
class Empty: pass
""",
    """
import os, os.path, sys as system, json
import undefined_x
from a import *
from __future__ import annotations
from b import kept, added, quoted, hinted
__all__ = ["kept"]
__all__ += ("added",)
level = 0
class Outer:
    size = 1
    sizes = [size for _ in range(size)]
    def method(self, n=size) -> "quoted":
        return size, __file__, __name__, __class__
    def generic[T](self, item: T, other=T) -> size:
        return T
class Box[K](list[K]):
    key: K
type Pair[V] = tuple[V, Missing]
def counter(arg: hinted):
    global level, made, re
    import re
    level = made = 1
    total = seen = spare = 0
    noted: int = 1
    declared: int
    first, second = 1, 2
    bumped += 1
    gone = 1
    del gone, never
    def inner():
        nonlocal total
        total = seen
        return [last := i for i in total], last, i
    spare = 2
    json = 1
    try: pass
    except Exception as error: pass
    return f"{made} {nowhere}"
""",
    """
import a
import a
import b.c
import b.c
import d, d
def f(): pass
def f(): pass
f = wrap(f)
class K:
    @property
    def p(self): pass
    @p.setter
    def p(self, v): pass
    def q(self): pass
    @staticmethod
    def q(): pass
    q = q2 = 1
    q = 2
try:
    import fast
except ImportError:
    fast = None
def g(): return g()
def g(): pass
def h(): pass
def h(): return h()
import e
e: int = 1
def e(): pass
import w
del w
import w
""",
]

REAL_MODULES = [
    inspect.getsource(module)
    for module in (json.decoder, shlex, string, textwrap, tomllib._parser)
]

ALL_SAMPLES = [*UNPARSEABLE, *PARSEABLE, *REAL_MODULES]


# Syntax and whitespace fragments for fuzzing cases that handwritten samples would miss.
_CODE_FRAGMENTS = (
    *(
        "x",
        "x=1",
        "1",
        "pass",
        "if x:",
        "def f():",
        "class A:",
        "lambda",
        "import x",
        "...",
    ),
    *(
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\\\n",
        "\\\r\n",
        " ",
        "\t",
        "\f",
        "\x1c",
        "\x85",
        "\u2028",
    ),
    *("#", "#c", "'a'", '"""', "f'", "'", "{x}", "{{", "é", *";:()[]{},*="),
)


def scrambled(count):
    """Generate short, reproducible random strings of code fragments. Few are valid Python."""
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(_CODE_FRAGMENTS, k=rng.randint(1, 8)))
            for _ in range(count)
        }
    )
