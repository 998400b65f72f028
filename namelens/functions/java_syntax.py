"""Per-file Java 8 scanner: declarations and calls with their character spans.

This is the only per-row Python in the library.  ``scan_java`` turns one
file's text into flat node tuples; everything relational -- removing nodes
inside calls, pairing declarations with enclosing methods -- is done by Spark
joins over these rows (see ``namelens.operators.extraction``).

Node kinds and spans (offsets are code-point positions after one leading
byte-order mark is dropped; ``end`` is exclusive):

* ``type``              class or interface name; span name .. closing brace
* ``enum``              enum name; span name .. closing brace
* ``enum_constant``     constant name; span name .. end of its arguments/body
* ``annotation``        annotation type name; span name .. closing brace
* ``annotation_member`` member of an annotation type; span name .. ';'
* ``method``            method name (not constructors); span name .. end of
                        body, with ``body_begin`` at the body's '{' (null when
                        the method has no body)
* ``variable``          variable declarator (field, local, for, resource);
                        span name .. end of its initializer
* ``call``              method call; span from the start of the whole
                        receiver chain to the closing ')', so that
                        ``a.b().c(d())`` gives c a span covering b and d

Every node is emitted, including those inside calls.  A file that is not
syntactically valid Java 8 raises ``JavaSyntaxError``.  The scanner checks
structure (tokens, brackets, declarations, statements, expression shape); it
does not resolve names or types.
"""

from __future__ import annotations

import re

__all__ = ["JavaSyntaxError", "scan_java", "NODE_KINDS"]

NODE_KINDS = ("type", "enum", "enum_constant", "annotation", "annotation_member",
              "method", "variable", "call")


class JavaSyntaxError(ValueError):
    pass


# Java 8 reserved words (literals true/false/null included).
KEYWORDS = frozenset("""
abstract assert boolean break byte case catch char class const continue default do
double else enum extends final finally float for goto if implements import instanceof
int interface long native new package private protected public return short static
strictfp super switch synchronized this throw throws transient try void volatile while
true false null
""".split())

PRIMITIVES = frozenset("boolean byte char short int long float double".split())
MODIFIERS = frozenset(
    "public protected private static abstract final native synchronized transient "
    "volatile strictfp default".split())

_TOKEN = re.compile(r"""
  (?P<ws>[ \t\f\r\n\x0b]+)
| (?P<lc>//[^\r\n]*)
| (?P<bc>/\*.*?\*/)
| (?P<str>"(?:[^"\\\r\n]|\\.)*")
| (?P<chr>'(?:[^'\\\r\n]|\\.)+')
| (?P<num>0[xX][0-9a-fA-F_]*(?:\.[0-9a-fA-F_]*)?(?:[pP][+-]?[0-9_]+)?[lLfFdD]?
        |0[bB][01_]+[lL]?
        |(?:[0-9][0-9_]*(?:\.[0-9_]*)?|\.[0-9][0-9_]*)(?:[eE][+-]?[0-9_]+)?[lLfFdD]?)
| (?P<id>(?:[^\W\d]|\$)[\w$]*)
| (?P<op>>>>=|<<=|\.\.\.|->|::|\+\+|--|&&|\|\||[!=<+\-*/%&|^]=|<<|[{}()\[\];,.@=<>!~?:+\-*/&|^%])
""", re.X | re.S)


class Tok:
    __slots__ = ("kind", "text", "start", "end")

    def __init__(self, kind, text, start, end):
        self.kind = kind
        self.text = text
        self.start = start
        self.end = end


def tokenize(text: str) -> list[Tok]:
    toks = []
    pos, n = 0, len(text)
    match = _TOKEN.match
    while pos < n:
        m = match(text, pos)
        if m is None:
            raise JavaSyntaxError(f"unexpected character {text[pos]!r} at {pos}")
        kind = m.lastgroup
        if kind == "id" and m.group() in KEYWORDS:
            kind = "kw"
        if kind not in ("ws", "lc", "bc"):
            toks.append(Tok(kind, m.group(), pos, m.end()))
        pos = m.end()
    toks.append(Tok("eof", "", n, n))
    return toks


_BINARY = frozenset("|| && | ^ & == != < > <= >= << + - * / % = += -= *= /= %= &= |= ^= <<= >>>=".split())
_PRIMARY_START_KW = frozenset(["this", "super", "new", "true", "false", "null"]) | PRIMITIVES | {"void"}


class _Parser:
    def __init__(self, text: str):
        self.toks = tokenize(text)
        self.i = 0
        self.nodes: list[tuple] = []

    # -- token helpers ---------------------------------------------------
    def peek(self, k: int = 0) -> Tok:
        j = self.i + k
        return self.toks[j] if j < len(self.toks) else self.toks[-1]

    def at(self, text: str, k: int = 0) -> bool:
        t = self.peek(k)
        return t.text == text and t.kind in ("op", "kw")

    def next(self) -> Tok:
        t = self.toks[self.i]
        if t.kind == "eof":
            raise JavaSyntaxError("unexpected end of file")
        self.i += 1
        return t

    def expect(self, text: str) -> Tok:
        t = self.peek()
        if t.text != text or t.kind not in ("op", "kw"):
            raise JavaSyntaxError(f"expected {text!r} at {t.start}, found {t.text!r}")
        return self.next()

    def ident(self) -> Tok:
        t = self.peek()
        if t.kind != "id":
            raise JavaSyntaxError(f"expected identifier at {t.start}, found {t.text!r}")
        return self.next()

    def emit(self, kind, name_tok, end, body_begin=None):
        self.nodes.append((kind, name_tok.text, name_tok.start, end, body_begin))

    def skip_balanced(self, open_: str, close: str) -> int:
        """Skip from an opening bracket to its match; return the end offset."""
        self.expect(open_)
        depth = 1
        while depth:
            t = self.next()
            if t.kind == "op":
                if t.text == open_:
                    depth += 1
                elif t.text == close:
                    depth -= 1
        return self.toks[self.i - 1].end

    def matching(self, k: int) -> int:
        """Index of the bracket closing the one at index ``i + k`` (or -1)."""
        j = self.i + k
        open_ = self.toks[j].text
        close = {"(": ")", "[": "]", "{": "}"}[open_]
        depth = 0
        while j < len(self.toks) - 1:
            t = self.toks[j]
            if t.kind == "op":
                if t.text == open_:
                    depth += 1
                elif t.text == close:
                    depth -= 1
                    if depth == 0:
                        return j
            j += 1
        return -1

    # -- compilation unit --------------------------------------------------
    def compilation_unit(self):
        save = self.i
        self.annotations()
        if self.at("package"):
            self.next()
            self.qualified_name()
            self.expect(";")
        else:
            self.i = save
        while self.at("import"):
            self.next()
            if self.at("static"):
                self.next()
            self.ident()
            while self.at("."):
                self.next()
                if self.at("*"):
                    self.next()
                    break
                self.ident()
            self.expect(";")
        while self.peek().kind != "eof":
            if self.at(";"):
                self.next()
                continue
            self.modifiers()
            self.type_declaration()

    def qualified_name(self):
        self.ident()
        while self.at(".") and self.peek(1).kind == "id":
            self.next()
            self.ident()

    def annotation(self):
        self.expect("@")
        self.qualified_name()
        if self.at("("):
            self.skip_balanced("(", ")")

    def annotations(self):
        while self.at("@") and not self.at("interface", 1):
            self.annotation()

    def modifiers(self):
        while True:
            t = self.peek()
            if t.kind == "kw" and t.text in MODIFIERS:
                self.next()
            elif self.at("@") and not self.at("interface", 1):
                self.annotation()
            else:
                return

    def is_type_declaration_start(self) -> bool:
        return (self.at("class") or self.at("interface") or self.at("enum")
                or (self.at("@") and self.at("interface", 1)))

    def type_declaration(self):
        if self.at("class") or self.at("interface"):
            self.next()
            name = self.ident()
            while not self.at("{"):
                t = self.next()
                if t.text in (";", "}", "(", ")"):
                    raise JavaSyntaxError(f"bad type header at {t.start}")
            end = self.class_body()
            self.emit("type", name, end)
        elif self.at("enum"):
            self.next()
            name = self.ident()
            while not self.at("{"):
                t = self.next()
                if t.text in (";", "}", "(", ")"):
                    raise JavaSyntaxError(f"bad enum header at {t.start}")
            end = self.enum_body()
            self.emit("enum", name, end)
        elif self.at("@") and self.at("interface", 1):
            self.next()
            self.next()
            name = self.ident()
            end = self.annotation_body()
            self.emit("annotation", name, end)
        else:
            t = self.peek()
            raise JavaSyntaxError(f"expected a type declaration at {t.start}, found {t.text!r}")

    # -- bodies --------------------------------------------------------------
    def class_body(self) -> int:
        self.expect("{")
        while not self.at("}"):
            if self.peek().kind == "eof":
                raise JavaSyntaxError("unterminated class body")
            self.member()
        return self.next().end

    def enum_body(self) -> int:
        self.expect("{")
        while not (self.at(";") or self.at("}")):
            self.annotations()
            name = self.ident()
            end = name.end
            if self.at("("):
                end = self.arguments()
            if self.at("{"):
                end = self.class_body()
            self.emit("enum_constant", name, end)
            if self.at(","):
                self.next()
            elif not (self.at(";") or self.at("}")):
                raise JavaSyntaxError(f"bad enum constant list at {self.peek().start}")
        if self.at(";"):
            self.next()
            while not self.at("}"):
                if self.peek().kind == "eof":
                    raise JavaSyntaxError("unterminated enum body")
                self.member()
        return self.expect("}").end

    def annotation_body(self) -> int:
        self.expect("{")
        while not self.at("}"):
            if self.at(";"):
                self.next()
                continue
            self.modifiers()
            if self.is_type_declaration_start():
                self.type_declaration()
                continue
            self.parse_type()
            name = self.ident()
            if self.at("("):
                self.expect("(")
                self.expect(")")
                if self.at("default"):
                    self.next()
                    self.element_value()
                end = self.expect(";").end
                self.emit("annotation_member", name, end)
            else:
                self.declarators_rest(name)
                self.expect(";")
        return self.expect("}").end

    def element_value(self):
        if self.at("@"):
            self.annotation()
        elif self.at("{"):
            self.skip_balanced("{", "}")
        else:
            self.expression()

    def member(self):
        if self.at(";"):
            self.next()
            return
        if self.at("{"):
            self.block()
            return
        if self.at("static") and self.at("{", 1):
            self.next()
            self.block()
            return
        self.modifiers()
        if self.is_type_declaration_start():
            self.type_declaration()
            return
        if self.at("<"):
            self.type_arguments()
        if self.peek().kind == "id" and self.at("(", 1):
            # Constructor: its body is a block, but it is not a method scope.
            self.next()
            self.skip_balanced("(", ")")
            self.throws_clause()
            self.block()
            return
        self.parse_type()
        name = self.ident()
        if self.at("("):
            self.skip_balanced("(", ")")
            while self.at("["):
                self.expect("[")
                self.expect("]")
            self.throws_clause()
            if self.at("{"):
                body_begin = self.peek().start
                end = self.block()
                self.emit("method", name, end, body_begin)
            else:
                if self.at("default"):
                    self.next()
                    self.element_value()
                end = self.expect(";").end
                self.emit("method", name, end)
            return
        self.declarators_rest(name)
        self.expect(";")

    def throws_clause(self):
        if self.at("throws"):
            self.next()
            self.parse_type()
            while self.at(","):
                self.next()
                self.parse_type()

    def declarators_rest(self, name: Tok):
        """Declarators after the first name, up to (not including) ';'."""
        while True:
            while self.at("["):
                self.expect("[")
                self.expect("]")
            end = name.end
            if self.at("="):
                self.next()
                end = self.variable_initializer()
            self.emit("variable", name, end)
            if not self.at(","):
                return
            self.next()
            name = self.ident()

    def variable_initializer(self) -> int:
        if self.at("{"):
            return self.array_initializer()
        return self.expression()

    def array_initializer(self) -> int:
        self.expect("{")
        while not self.at("}"):
            self.variable_initializer()
            if self.at(","):
                self.next()
            elif not self.at("}"):
                raise JavaSyntaxError(f"bad array initializer at {self.peek().start}")
        return self.next().end

    # -- types ---------------------------------------------------------------
    def type_arguments(self):
        self.expect("<")
        depth = 1
        while depth:
            t = self.next()
            if t.text == "<":
                depth += 1
            elif t.text == ">":
                depth -= 1
            elif t.text == "<<":
                depth += 2
            elif t.text in ("{", "}", ";", "(", ")", "=", "->"):
                raise JavaSyntaxError(f"bad type arguments at {t.start}")

    def parse_type(self):
        self.annotations()
        t = self.peek()
        if t.kind == "kw" and (t.text in PRIMITIVES or t.text == "void"):
            self.next()
        else:
            self.ident()
            if self.at("<"):
                self.type_arguments()
            while self.at(".") and (self.peek(1).kind == "id" or self.at("@", 1)):
                self.next()
                self.annotations()
                self.ident()
                if self.at("<"):
                    self.type_arguments()
        while self.at("[") and self.at("]", 1):
            self.next()
            self.next()

    def try_type_then(self, follow) -> bool:
        """Whether a type followed by an identifier and one of ``follow`` starts here."""
        save = self.i
        try:
            self.parse_type()
            ok = self.peek().kind == "id" and self.peek(1).text in follow
        except JavaSyntaxError:
            ok = False
        self.i = save
        return ok

    # -- statements ----------------------------------------------------------
    def block(self) -> int:
        self.expect("{")
        while not self.at("}"):
            if self.peek().kind == "eof":
                raise JavaSyntaxError("unterminated block")
            self.block_statement()
        return self.next().end

    def local_variable_start(self) -> bool:
        save = self.i
        try:
            while self.at("final") or (self.at("@") and not self.at("interface", 1)):
                if self.at("final"):
                    self.next()
                else:
                    self.annotation()
            return self.try_type_then(("=", ",", ";", "[", ":"))
        except JavaSyntaxError:
            return False
        finally:
            self.i = save

    def local_variables(self):
        while self.at("final") or self.at("@"):
            if self.at("final"):
                self.next()
            else:
                self.annotation()
        self.parse_type()
        self.declarators_rest(self.ident())

    def block_statement(self):
        t = self.peek()
        if t.kind == "kw" and t.text in ("class", "interface", "enum", "abstract", "static",
                                          "strictfp") or (t.text == "final" and self._type_after_mods()):
            self.modifiers()
            self.type_declaration()
            return
        if self.at("@") and self._type_after_mods():
            self.modifiers()
            self.type_declaration()
            return
        if self.local_variable_start():
            self.local_variables()
            self.expect(";")
            return
        self.statement()

    def _type_after_mods(self) -> bool:
        save = self.i
        try:
            self.modifiers()
            return self.is_type_declaration_start()
        except JavaSyntaxError:
            return False
        finally:
            self.i = save

    def par_expression(self):
        self.expect("(")
        self.expression()
        self.expect(")")

    def statement(self):
        t = self.peek()
        text = t.text if t.kind in ("kw", "op") else None
        if text == "{":
            self.block()
        elif text == ";":
            self.next()
        elif text == "if":
            self.next()
            self.par_expression()
            self.statement()
            if self.at("else"):
                self.next()
                self.statement()
        elif text == "while":
            self.next()
            self.par_expression()
            self.statement()
        elif text == "do":
            self.next()
            self.statement()
            self.expect("while")
            self.par_expression()
            self.expect(";")
        elif text == "for":
            self.for_statement()
        elif text == "try":
            self.try_statement()
        elif text == "switch":
            self.next()
            self.par_expression()
            self.expect("{")
            while not self.at("}"):
                if self.at("case"):
                    self.next()
                    self.expression()
                    self.expect(":")
                elif self.at("default") and self.at(":", 1):
                    self.next()
                    self.next()
                elif self.peek().kind == "eof":
                    raise JavaSyntaxError("unterminated switch")
                else:
                    self.block_statement()
            self.next()
        elif text == "synchronized":
            self.next()
            self.par_expression()
            self.block()
        elif text == "return":
            self.next()
            if not self.at(";"):
                self.expression()
            self.expect(";")
        elif text == "throw":
            self.next()
            self.expression()
            self.expect(";")
        elif text in ("break", "continue"):
            self.next()
            if self.peek().kind == "id":
                self.next()
            self.expect(";")
        elif text == "assert":
            self.next()
            self.expression()
            if self.at(":"):
                self.next()
                self.expression()
            self.expect(";")
        elif t.kind == "id" and self.at(":", 1):
            self.next()
            self.next()
            self.statement()
        else:
            self.expression()
            self.expect(";")

    def for_statement(self):
        self.expect("for")
        self.expect("(")
        if self.local_variable_start():
            save = self.i
            while self.at("final") or self.at("@"):
                if self.at("final"):
                    self.next()
                else:
                    self.annotation()
            self.parse_type()
            name = self.ident()
            if self.at(":"):
                self.next()
                self.expression()
                self.emit("variable", name, name.end)
            else:
                self.i = save
                self.local_variables()
                self.expect(";")
                self._for_rest()
                return
            self.expect(")")
            self.statement()
            return
        if not self.at(";"):
            self.expression_list()
        self.expect(";")
        self._for_rest()

    def _for_rest(self):
        if not self.at(";"):
            self.expression()
        self.expect(";")
        if not self.at(")"):
            self.expression_list()
        self.expect(")")
        self.statement()

    def expression_list(self):
        self.expression()
        while self.at(","):
            self.next()
            self.expression()

    def try_statement(self):
        self.expect("try")
        has_resources = self.at("(")
        if has_resources:
            self.next()
            while not self.at(")"):
                while self.at("final") or self.at("@"):
                    if self.at("final"):
                        self.next()
                    else:
                        self.annotation()
                self.parse_type()
                name = self.ident()
                self.expect("=")
                end = self.expression()
                self.emit("variable", name, end)
                if self.at(";"):
                    self.next()
                elif not self.at(")"):
                    raise JavaSyntaxError(f"bad resource at {self.peek().start}")
            self.next()
        self.block()
        handlers = 0
        while self.at("catch"):
            self.next()
            self.skip_balanced("(", ")")
            self.block()
            handlers += 1
        if self.at("finally"):
            self.next()
            self.block()
            handlers += 1
        if not handlers and not has_resources:
            raise JavaSyntaxError("try without catch or finally")

    # -- expressions ---------------------------------------------------------
    def expression(self) -> int:
        """Parse one expression; return the end offset of its last token."""
        while True:
            self.unary()
            if not self.binary_operator():
                return self.toks[self.i - 1].end

    def binary_operator(self) -> bool:
        t = self.peek()
        if t.kind == "kw" and t.text == "instanceof":
            self.next()
            self.parse_type()
            return self.binary_operator()
        if t.kind != "op":
            return False
        if t.text == "?":
            self.next()
            self.expression()
            self.expect(":")
            return True
        if t.text == ">":
            # '>' tokens stand alone; adjacent ones form >>, >>>, >=, >>=, >>>=.
            self.next()
            while self.peek().start == self.toks[self.i - 1].end and self.peek().text in (">", "=", ">="):
                self.next()
            return True
        if t.text in _BINARY:
            self.next()
            return True
        return False

    def unary(self):
        while self.peek().kind == "op" and self.peek().text in ("+", "-", "!", "~", "++", "--"):
            self.next()
        t = self.peek()
        if t.kind == "id" and self.at("->", 1):
            self.next()
            self.next()
            self.lambda_body()
            return
        if self.at("("):
            close = self.matching(0)
            if close < 0:
                raise JavaSyntaxError("unbalanced parenthesis")
            after = self.toks[close + 1]
            if after.text == "->":
                self.i = close + 2
                self.lambda_body()
                return
            if self.is_cast(close):
                self.next()
                self.parse_type()
                while self.at("&"):
                    self.next()
                    self.parse_type()
                self.expect(")")
                self.unary()
                return
        self.postfix_chain()

    def is_cast(self, close: int) -> bool:
        save = self.i
        try:
            self.next()
            self.parse_type()
            while self.at("&"):
                self.next()
                self.parse_type()
            if self.i != close:
                return False
            inner_first = self.toks[save + 1]
            after = self.toks[close + 1]
            if inner_first.kind == "kw" and inner_first.text in PRIMITIVES and close == save + 2 \
                    or (inner_first.kind == "kw" and inner_first.text in PRIMITIVES
                        and all(tok.text in ("[", "]") for tok in self.toks[save + 2:close])):
                return True
            if after.kind in ("id", "num", "str", "chr"):
                return True
            if after.kind == "kw" and after.text in _PRIMARY_START_KW:
                return True
            return after.kind == "op" and after.text in ("(", "!", "~")
        except JavaSyntaxError:
            return False
        finally:
            self.i = save

    def lambda_body(self):
        if self.at("{"):
            self.block()
        else:
            self.expression()

    def arguments(self) -> int:
        self.expect("(")
        if not self.at(")"):
            self.expression_list()
        return self.expect(")").end

    def postfix_chain(self):
        start = self.peek().start
        calls: list[tuple[Tok, int]] = []
        self.primary(calls)
        while True:
            if self.at("."):
                self.next()
                if self.at("<"):
                    self.type_arguments()
                t = self.peek()
                if t.kind == "id":
                    self.next()
                    if self.at("("):
                        calls.append((t, self.arguments()))
                elif t.text == "new" and t.kind == "kw":
                    self.creator()
                elif t.kind == "kw" and t.text in ("this", "class"):
                    self.next()
                elif t.kind == "kw" and t.text == "super":
                    self.next()
                    if self.at("("):
                        self.arguments()
                else:
                    raise JavaSyntaxError(f"bad selector at {t.start}")
            elif self.at("["):
                if self.at("]", 1):
                    while self.at("[") and self.at("]", 1):
                        self.next()
                        self.next()
                    if self.at("."):
                        self.next()
                        self.expect("class")
                    elif not self.at("::"):
                        raise JavaSyntaxError(f"bad array type at {self.peek().start}")
                else:
                    self.next()
                    self.expression()
                    self.expect("]")
            elif self.at("::"):
                self.next()
                if self.at("<"):
                    self.type_arguments()
                if self.at("new"):
                    self.next()
                else:
                    self.ident()
            elif self.at("++") or self.at("--"):
                self.next()
            else:
                break
        for name, end in calls:
            self.nodes.append(("call", name.text, start, end, None))

    def primary(self, calls):
        t = self.peek()
        if t.kind in ("num", "str", "chr"):
            self.next()
        elif t.kind == "id":
            self.next()
            if self.at("("):
                calls.append((t, self.arguments()))
            elif self.at("<") and self._generic_type_ref():
                pass
        elif t.kind == "kw":
            if t.text in ("true", "false", "null"):
                self.next()
            elif t.text in ("this", "super"):
                self.next()
                if self.at("("):
                    self.arguments()  # constructor invocation, not a call
            elif t.text == "new":
                self.creator()
            elif t.text in PRIMITIVES or t.text == "void":
                self.next()
                while self.at("[") and self.at("]", 1):
                    self.next()
                    self.next()
                if self.at("."):
                    self.next()
                    self.expect("class")
                elif not self.at("::"):
                    raise JavaSyntaxError(f"bad primitive expression at {t.start}")
            else:
                raise JavaSyntaxError(f"unexpected {t.text!r} at {t.start}")
        elif self.at("("):
            self.next()
            self.expression()
            self.expect(")")
        elif self.at("{"):
            self.array_initializer()
        elif self.at("@"):
            raise JavaSyntaxError(f"unexpected annotation at {t.start}")
        else:
            raise JavaSyntaxError(f"unexpected {t.text!r} at {t.start}")

    def _generic_type_ref(self) -> bool:
        """``Type<Args>::name`` in an expression: consume the type arguments."""
        save = self.i
        try:
            self.type_arguments()
            while self.at(".") and self.peek(1).kind == "id":
                self.next()
                self.next()
                if self.at("<"):
                    self.type_arguments()
            while self.at("[") and self.at("]", 1):
                self.next()
                self.next()
            if self.at("::"):
                return True
        except JavaSyntaxError:
            pass
        self.i = save
        return False

    def creator(self):
        self.expect("new")
        if self.at("<"):
            self.type_arguments()
        self.annotations()
        t = self.peek()
        if t.kind == "kw" and t.text in PRIMITIVES:
            self.next()
        else:
            self.ident()
            if self.at("<"):
                self.type_arguments()
            while self.at("."):
                self.next()
                self.annotations()
                self.ident()
                if self.at("<"):
                    self.type_arguments()
        if self.at("["):
            while self.at("["):
                self.next()
                if not self.at("]"):
                    self.expression()
                self.expect("]")
            if self.at("{"):
                self.array_initializer()
            return
        self.arguments()
        if self.at("{"):
            self.class_body()


def _line_starts(text: str) -> list[int]:
    return [0] + [m.end() for m in re.finditer(r"\r\n|\r|\n", text)]


def scan_java(content: str) -> list[tuple]:
    """Nodes of one Java file as (kind, name, begin, end, body_begin, begin_line, end_line).

    Raises ``JavaSyntaxError`` when the text is not a valid Java 8
    compilation unit.  One leading U+FEFF is ignored.
    """
    import bisect
    text = content[1:] if content.startswith("\ufeff") else content
    parser = _Parser(text)
    parser.compilation_unit()
    starts = _line_starts(text)
    out = []
    for kind, name, begin, end, body_begin in parser.nodes:
        out.append((kind, name, begin, end, body_begin,
                    bisect.bisect_right(starts, begin), bisect.bisect_right(starts, max(begin, end - 1))))
    return out


# ---------------------------------------------------------------------------
# Arrow batch adapter for ``DataFrame.mapInArrow``

NODE_COLUMNS = ("repo", "path", "filename", "kind", "name", "begin_pos", "end_pos",
                "body_begin", "begin_line", "end_line")
NODE_SCHEMA_DDL = ("repo string, path string, filename string, kind string, name string, "
                   "begin_pos int, end_pos int, body_begin int, begin_line int, end_line int")


# Node rows per output batch; a batch is flushed after the file that fills it,
# so memory stays bounded however many files an input batch holds.
OUTPUT_BATCH_ROWS = 8192


def scan_batches(batches):
    """Turn batches of (repo, path, filename, content) into node batches.

    A file that does not parse yields one row of kind ``error`` whose name is
    the reason, so a bad file never stops the job.
    """
    import sys

    import pyarrow as pa

    sys.setrecursionlimit(max(sys.getrecursionlimit(), 20000))
    names = list(NODE_COLUMNS)

    def to_batch(cols):
        return pa.RecordBatch.from_arrays(
            [pa.array(cols[n], type=pa.string() if i < 5 else pa.int32()) for i, n in enumerate(names)],
            names=names)

    cols = {n: [] for n in names}
    for batch in batches:
        # One file at a time becomes Python strings, not the whole batch.
        files = zip(*(batch.column(n) for n in ("repo", "path", "filename", "content")))
        for repo, path, filename, content in (map(lambda v: v.as_py(), file) for file in files):
            try:
                nodes = scan_java(content or "")
            except (JavaSyntaxError, RecursionError) as exc:
                nodes = [("error", str(exc) or type(exc).__name__, None, None, None, None, None)]
            for kind, name, begin, end, body_begin, begin_line, end_line in nodes:
                cols["repo"].append(repo)
                cols["path"].append(path)
                cols["filename"].append(filename)
                cols["kind"].append(kind)
                cols["name"].append(name)
                cols["begin_pos"].append(begin)
                cols["end_pos"].append(end)
                cols["body_begin"].append(body_begin)
                cols["begin_line"].append(begin_line)
                cols["end_line"].append(end_line)
            if len(cols["repo"]) >= OUTPUT_BATCH_ROWS:
                yield to_batch(cols)
                cols = {n: [] for n in names}
    if cols["repo"]:
        yield to_batch(cols)
