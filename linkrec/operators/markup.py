"""A small HTML tree for the page extractors, run inside executor tasks.

Built on the standard library's ``html.parser``: it copes with void
elements, implied ``</li>`` and ``</p>``, and stray end tags the way HTML5
browsers do for the markup found on listing and post pages.  Selectors are
compound ``tag#id.class`` parts joined by the descendant combinator; a
selection includes the element it starts from, and ancestors are looked for
up to and including that element.  Text follows the usual DOM-text rule:
entities decoded, whitespace runs collapsed to one space, a space before
block elements, trimmed.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col command embed hr img input keygen link meta param source track wbr".split()
)
# Block-level elements: text before them is separated by a space.
BLOCK_TAGS = frozenset(
    (
        "html head body frameset script noscript style meta link title frame noframes section nav aside "
        "hgroup header footer p h1 h2 h3 h4 h5 h6 ul ol pre div blockquote hr address figure figcaption "
        "form fieldset ins del s dl dt dd li table caption thead tfoot tbody colgroup col tr th td video "
        "audio canvas details menu plaintext template article main svg math"
    ).split()
)
# A new <p>, list item or block closes an open <p>.
_CLOSES_P = frozenset(
    (
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr li "
        "main menu nav ol p pre section table ul"
    ).split()
)
# A new <li> closes an open <li> unless one of these lies in between.
_LI_SCOPE = frozenset("ul ol table td th html body button".split())
_RUNS = re.compile("[ \t\n\r\f]+")


def _java_trim(s: str) -> str:
    """Strip every character up to U+0020 at both ends."""
    return s.strip("".join(chr(i) for i in range(33)))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "data")

    def __init__(self, tag: str | None, attrs: dict | None = None, data: str | None = None):
        self.tag, self.attrs, self.data = tag, attrs or {}, data
        self.children: list[Node] = []
        self.parent: Node | None = None

    # -- structure ----------------------------------------------------------
    def append(self, child: Node) -> None:
        child.parent = self
        self.children.append(child)

    def remove(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None

    def iter(self):
        """This element and every element below it, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.tag is not None:
                yield node
                stack.extend(reversed(node.children))

    # -- attributes ---------------------------------------------------------
    def attr(self, name: str) -> str:
        return self.attrs.get(name) or ""

    def classes(self) -> set[str]:
        return {c.lower() for c in self.attr("class").split()}

    # -- text ---------------------------------------------------------------
    def text(self) -> str:
        out: list[str] = []

        def ends_space() -> bool:
            return bool(out) and out[-1].endswith(" ")

        waiting = self.children[::-1]  # a stack, as pages may be nested deeper than Python can call
        while waiting:
            node = waiting.pop()
            if node.tag is None:
                piece = _RUNS.sub(" ", node.data)
                if ends_space() and piece.startswith(" "):
                    piece = piece[1:]
                if piece:
                    out.append(piece)
            else:
                if out and (node.tag in BLOCK_TAGS or node.tag == "br") and not ends_space():
                    out.append(" ")
                waiting.extend(reversed(node.children))
        return _java_trim("".join(out))

    # -- serialisation ------------------------------------------------------
    def inner_html(self) -> str:
        out: list[str] = []
        waiting: list[Node | str] = self.children[::-1]
        while waiting:
            node = waiting.pop()
            if isinstance(node, str):  # the end tag of an element whose content is written
                out.append(node)
            elif node.tag is None:
                out.append(_escape_text(node.data))
            else:
                out.append(_start_tag(node))
                if node.tag not in VOID_TAGS:
                    waiting.append(f"</{node.tag}>")
                    waiting.extend(reversed(node.children))
        return "".join(out)


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\xa0", "&nbsp;")


def _escape_attr(s: str) -> str:
    return s.replace("&", "&amp;").replace('"', "&quot;").replace("\xa0", "&nbsp;")


def _start_tag(node: Node) -> str:
    attrs = "".join(f' {k}="{_escape_attr(v)}"' if v is not None else f" {k}" for k, v in node.attrs.items())
    return f"<{node.tag}{attrs}>"


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]

    def _close_p(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                del self.stack[i:]
                return
            if tag in _LI_SCOPE:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    break
                if t in _LI_SCOPE:
                    break
        if tag in _CLOSES_P:
            self._close_p()
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].append(Node(None, data=data))


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


class _Compound:
    __slots__ = ("tag", "id", "classes")

    def __init__(self, text: str):
        self.tag, self.id, self.classes = None, None, []
        token, kind = "", "tag"
        for ch in text + "\0":
            if ch in "#.\0":
                if token:
                    if kind == "tag":
                        self.tag = token.lower()
                    elif kind == "id":
                        self.id = token
                    else:
                        self.classes.append(token.lower())
                token, kind = "", {"#": "id", ".": "class", "\0": kind}[ch]
            else:
                token += ch

    def matches(self, node: Node) -> bool:
        if self.tag and node.tag != self.tag:
            return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        if self.classes:
            have = node.classes()
            return all(c in have for c in self.classes)
        return True


_COMPILED: dict[str, list[_Compound]] = {}


def _compile(selector: str) -> list[_Compound]:
    parts = _COMPILED.get(selector)
    if parts is None:
        parts = [_Compound(p) for p in selector.split()]
        _COMPILED[selector] = parts
    return parts


def select(root: Node, selector: str) -> list[Node]:
    """Elements at or below ``root`` matching ``selector``, in document order."""
    parts = _compile(selector)
    last, ancestors = parts[-1], parts[:-1]
    found = []
    for node in root.iter():
        if not last.matches(node):
            continue
        need = len(ancestors) - 1
        cur = node
        while need >= 0 and cur is not root:
            cur = cur.parent
            if cur is None:
                break
            if ancestors[need].matches(cur):
                need -= 1
        if need < 0:
            found.append(node)
    return found


def select_first(root: Node, selector: str) -> Node | None:
    hits = select(root, selector)
    return hits[0] if hits else None


def first_attr(nodes: list[Node], name: str) -> str:
    """The attribute from the first element that has it, else the empty string."""
    for node in nodes:
        if name in node.attrs:
            return node.attrs[name]
    return ""


def joined_text(nodes: list[Node]) -> str:
    """Texts of several elements joined by one space."""
    out = ""
    for node in nodes:
        if out:
            out += " "
        out += node.text()
    return out
