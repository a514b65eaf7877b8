"""Texts with every oddity that the operators have to take, made up for the tests."""


def words(n, start=0):
    return " ".join(f"word{i}" for i in range(start, start + n))


ODD = [
    (1, words(60)),
    (2, words(60).replace(" ", " \t\n")),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "a"),
    (7, "Żółć naïve 漢字かな 😀 é <|endoftext|> don't   stop\r\n\r\nnow "),
    (8, "same line here\nsame line here\nother\nsame line here"),
    (8, "same line here\nsame line here\nother\nsame line here"),
    (9, words(60)),
    (9, "another text of a repeated id"),
    (None, words(60)),
    (None, "a text without an id"),
    (10, "x" * 30_000 + " " + "long " * 20_000),
    (11, words(8) + " " + words(8) + " " + words(40, 100)),
]
