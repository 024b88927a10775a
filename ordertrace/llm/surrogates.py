"""Replace personal data by keyed surrogates of the same type.

Every surrogate is the image of its original under a secret permutation of all strings with
the same shape: digits stay digits, vowels vowels, consonants consonants, case and
separators stand where they stood, and each script keeps its letters. So the same person or
number gets the same surrogate in every text (coreference) and different ones get different
surrogates (distinctness), without a table of what was replaced. Given names map to given
names of the same gender and script. No string maps to itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate
from math import prod
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from ordertrace.llm.common import slices

#: Given names by script and gender. Names that are mostly other words where a sentence
#: begins (Will, May, Hope) are left out: they would turn the word behind them into a surname.
GIVEN_NAMES = {
    "latin female": """
        Anna Maria Emma Sophie Laura Julia Sarah Elena Carmen Lucia Claire Camille Chloe Ingrid Katharina Emily Olivia Alice Isabel Marie
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol
        Amanda Dorothy Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Helen Samantha Katherine
        Christine Debra Rachel Carolyn Janet Catherine Heather Diane Ruth Julie Joyce Virginia Kelly Lauren Christina Joan Evelyn Judith Megan
        Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara Kathryn Janice Abigail Sophia Frances Jean Judy Isabella Charlotte Amelia
        Harriet Eleanor Lucy Lily Ella Jane Victoria Grace Zoe Molly Fiona Siobhan Niamh Aoife Bridget Caroline Louise Georgina Emilia Clara
        Ursula Monika Petra Sabine Renate Helga Karin Brigitte Gisela Susanne Andrea Claudia Birgit Gabriele Heike Silke Anja Nadine Katrin
        Kathrin Lena Lea Leonie Johanna Greta Frieda Hannelore Elfriede Gertrud Hildegard Erika Angelika Ute Jutta Cornelia Franziska Antje Annette
        Nathalie Isabelle Sylvie Monique Françoise Valérie Véronique Sandrine Céline Aurélie Émilie Hélène Chloé Léa Manon Inès Jeanne
        Margaux Élodie Amélie Juliette Brigitta Geneviève Simone Odile Josephine Joséphine Thérèse Margot Mathilde Élise Elise Agnès Agnes
        María Lucía Ana Josefa Isabela Dolores Pilar Teresita Francisca Cristina Antonia Mercedes Rosario Beatriz Inés Sofía Martina Paula Daniela
        Valentina Camila Gabriela Alejandra Fernanda Ximena Guadalupe Verónica Raquel Silvia Marta Rocío Montserrat Consuelo Esperanza Juana Luisa
        Giulia Chiara Francesca Alessandra Federica Giovanna Paola Elisa Ilaria Bianca Rosa Angelina Lucrezia Ginevra Aurora Serena Roberta
        Mariana Joana Inês Catarina Leonor Matilde Fátima Margarida Larissa Letícia Juliana Fabiana Agnieszka Małgorzata Katarzyna Joanna Ewa
        Zofia Magdalena Aleksandra Barbora Jana Lenka Kateřina Zuzana Ilona Zsófia Katalin Ioana Elif Zeynep Ayşe Fatma Emine Hatice Merve
        Astrid Freja Sigrid Solveig Annika Kristina Linnea Maja Elin Karolina Aino Helmi Sanna Femke Sanne Anouk Marieke Lotte Saskia
        Fatima Aisha Khadija Maryam Leila Layla Yasmin Noor Amina Zainab Salma Huda Priya Ananya Deepika Lakshmi Sunita Anjali Kavita Pooja
        Yuki Sakura Haruka Yoko Akiko Keiko Naoko Mei Ling Xiu Jiayi Minji Soyeon Thuy Olga Natalia Svetlana Tatiana Irina Ekaterina Oksana Galina
    """.split(),
    "latin male": """
        John Michael David Thomas Peter Paul Carlos Miguel Javier Pierre Antoine Lucas Hans Stefan Klaus James Robert William Daniel Pablo
        Richard Joseph Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Jason Edward
        Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond
        Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter Keith Roger Terry Austin Sean Gerald
        Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent
        Mason Roy Ralph Bobby Russell Bradley Philip Phillip Eugene Oliver Harry Oscar Leo Liam Owen Callum Ewan Angus Declan Nigel Graham Simon
        Mark Martin Ian Neil Stuart Geoffrey Trevor Max Tom Tim Mike Steve Dave Jim Ben Sam Dan Matt Chris Alex Tony Nick Greg Jeff Ken Fred
        Wolfgang Jürgen Günter Günther Dieter Manfred Horst Helmut Gerhard Werner Uwe Bernd Rainer Ralf Jörg Andreas Matthias Markus Sebastian
        Florian Tobias Felix Jonas Lukas Leon Finn Moritz Maximilian Johannes Johann Karl Friedrich Heinrich Wilhelm Otto Ludwig Ernst Kurt Heinz
        Christoph Philipp Fabian Jan Sven Torsten Thorsten Holger Axel Dirk Volker Joachim Herbert Hermann Rudolf Anton Franz Josef Jakob Georg
        Jacques Michel Alain Philippe Bernard Nicolas Christophe Laurent Frédéric Olivier Julien Guillaume Sébastien Thierry Pascal Éric François
        Gérard René André Marcel Louis Henri Étienne Hugo Jules Théo Mathieu Matthieu Rémi Benoît Yves Xavier Didier Cédric Fabrice Jérôme Maxime
        José Manuel Francisco Antonio Jesús Alejandro Fernando Luis Sergio Jorge Alberto Álvaro Adrián Diego Raúl Rubén Enrique Ramón Vicente
        Andrés Joaquín Eduardo Ignacio Rafael Óscar Iván Emilio Gustavo Ricardo Rodrigo Mateo Santiago Felipe Hernán Julio César Arturo Gonzalo
        Giuseppe Giovanni Mario Luigi Angelo Vincenzo Salvatore Marco Matteo Lorenzo Alessandro Francesco Paolo Roberto Stefano Davide Luca
        Riccardo Federico Giorgio Enzo João Pedro Tiago Rui Nuno Paulo Gonçalo Bruno Thiago Piotr Krzysztof Andrzej Tomasz Paweł Marcin Michał
        Jakub Łukasz Wojciech Grzegorz Jiří Petr Pavel Tomáš Zdeněk László István Gábor Ferenc Andrei Mihai Mehmet Mustafa Ahmet Emre Murat Burak
        Lars Erik Anders Björn Gustav Magnus Nils Olaf Henrik Mikael Jens Søren Mikkel Rasmus Juha Mikko Antti Pekka Willem Pieter Joost Maarten
        Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Tariq Karim Rahul Amit Raj Vijay Sanjay Arjun Rohan Anil Suresh
        Hiroshi Takashi Kenji Haruto Takeshi Wei Jun Hao Jian Minho Jihoon Minh Vladimir Sergey Sergei Dmitry Ivan Igor Oleg Boris Alexei Mikhail Yuri
    """.split(),
    "cyrillic female": """
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Валентина Надежда Вера Любовь Дарья
        Алина Ксения Полина Виктория Александра Марина Лариса Оксана Тамара Нина Зоя Софья София Евгения Маргарита Яна Кристина Алёна Алла Раиса
    """.split(),
    "cyrillic male": """
        Иван Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Александр Павел Пётр Петр Евгений Юрий Виктор Олег Игорь Борис Василий
        Анатолий Константин Максим Роман Денис Антон Артём Артем Илья Кирилл Никита Егор Григорий Валерий Вячеслав Станислав Тимур Фёдор Георгий
    """.split(),
    "greek female": """
        Μαρία Ελένη Κατερίνα Σοφία Άννα Βασιλική Γεωργία Αικατερίνη Παναγιώτα Ευαγγελία Δήμητρα Κωνσταντίνα Ιωάννα Αγγελική Χριστίνα Ειρήνη
        Αναστασία Παρασκευή Φωτεινή Αλεξάνδρα Δέσποινα Ευγενία Χρυσούλα Νίκη Ζωή Θεοδώρα
    """.split(),
    "greek male": """
        Γιώργος Δημήτρης Νίκος Κώστας Γιάννης Παναγιώτης Γεώργιος Ιωάννης Κωνσταντίνος Δημήτριος Νικόλαος Βασίλης Βασίλειος Χρήστος Αθανάσιος
        Θανάσης Μιχάλης Μιχαήλ Ευάγγελος Σπύρος Αντώνης Αναστάσιος Θεόδωρος Ανδρέας Χαράλαμπος Αλέξανδρος Στέλιος Πέτρος Ηλίας Σταύρος
    """.split(),
}
TITLES = set(
    """
    Mr Mrs Ms Miss Mx Dr Prof Doctor Professor Herr Herrn Frau Fräulein Doktor Professorin Señor Señora Señorita Sr Sra Srta Dra Monsieur Madame
    Mademoiselle Mme Mlle Signor Signora Senhor Senhora Pani Господин Госпожа Κύριος Κυρία
    """.split()
)
#: Letters that may stand for each other, and digits.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
LETTERS += [x.upper() for x in LETTERS]
CLASS = {c: x for x in (*LETTERS, "0123456789") for c in x}
HEX = {c: x for x in ("0123456789", "abcdef") for c in x}
GIVEN = {n: names for names in GIVEN_NAMES.values() for n in names}

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[\w.%+-]")
SECRET = re.compile(r"(?<=[=:\s\"'])(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{20,}(?![\w-])")
NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
    r"|(?P<social>\d{3}-\d{2}-\d{4})(?!\w)|(?P<card>\d(?:[ -]?\d){12,18})(?!\w))"
)
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
CAPITALISED = re.compile(r"(?<!\w)[A-ZÀ-ÖØ-ÞĀ-ſȘȚΆ-ΫЀ-Я][^\W\d_]*(?!\w)")


class Surrogates:
    """Surrogates under one secret key. kind keeps the permutations of different types apart."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(200_000)(self._of)

    def _number(self, *what, below: int) -> int:
        raw = blake2b(repr(what).encode(), key=self.key, digest_size=16 + (below.bit_length() + 7) // 8 if below.bit_length() < 380 else 64).digest()
        return int.from_bytes(raw) % below

    def permuted(self, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
        """Another list of digits, each below its size; a permutation without fixed points.

        It is a keyed Feistel cipher with one step of a counter inside: encrypt, add one, decrypt.
        """
        half = len(sizes) // 2
        whole = lambda d, s: sum(x * m for x, m in zip(d, _places(s)))
        a, b = prod(sizes[:half]), prod(sizes[half:])
        if a * b < 2:
            return digits
        left, right = whole(digits[:half], sizes[:half]), whole(digits[half:], sizes[half:])
        shape = (kind, tuple(sizes))
        for r in range(4):
            left = (left + self._number(shape, r, 0, right, below=a)) % a
            right = (right + self._number(shape, r, 1, left, below=b)) % b
        left, right = (left, right + 1) if right + 1 < b else ((left + 1) % a, 0)
        for r in reversed(range(4)):
            right = (right - self._number(shape, r, 1, left, below=b)) % b
            left = (left - self._number(shape, r, 0, right, below=a)) % a
        return [v // m % n for v, s in ((left, sizes[:half]), (right, sizes[half:])) for m, n in zip(_places(s), s)]

    def shaped(self, kind: str, text: str) -> str:
        """Replace letters and digits within their classes; other characters stay."""
        classes = HEX if kind == "secret" and HEX.keys() >= set(text) else CLASS
        at = [k for k, c in enumerate(text) if c in classes]
        sets = [classes[text[k]] for k in at]
        if at and text[at[0]] in "123456789":
            sets[0] = "123456789"
        out = list(text)
        for k, s, d in zip(at, sets, self.permuted(kind, [s.index(text[k]) for k, s in zip(at, sets)], [len(s) for s in sets])):
            out[k] = s[d]
        return "".join(out)

    def _of(self, kind: str, text: str) -> str:
        if kind == "given" and text in GIVEN:
            names = GIVEN[text]
            return names[self.permuted("given", [names.index(text)], [len(names)])[0]]
        if kind == "ip":
            return ".".join(map(str, self.permuted(kind, [int(x) for x in text.split(".")], [256] * 4)))
        if kind == "card":  # what the check digit is off by stays the same, so valid numbers stay valid
            digits = [c for c in text if c.isdigit()]
            body = self.shaped(kind, "".join(digits[:-1]))
            last = (int(digits[-1]) - _check("".join(digits[:-1])) + _check(body)) % 10
            new = iter(f"{body}{last}")
            return "".join(next(new) if c.isdigit() else c for c in text)
        if kind == "email":
            name, _, host = text.rpartition("@")
            reserved = re.search(r"(^|\.)example(\.\w+)?$", host.lower())
            return self.shaped(kind, name) + "@" + (host if reserved else self.shaped("host", host.rpartition(".")[0]) + "." + host.rpartition(".")[2] + ".example")
        if kind == "phone" and text.startswith("+"):
            code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text).group()
            return code + self.shaped(kind, text[len(code) :])
        return self.shaped(kind, text)


def _places(sizes: list[int]) -> list[int]:
    """What each digit of a mixed-radix number counts; the last counts 1."""
    return list(accumulate(sizes[:0:-1], mul, initial=1))[::-1] if sizes else []


def _check(body: str) -> int:
    """The Luhn check digit of a number."""
    twice = [sum(divmod(2 * int(c), 10)) if k % 2 == 0 else int(c) for k, c in enumerate(reversed(body))]
    return -sum(twice) % 10


def names_of(text: str) -> dict[str, str]:
    """Words that name people, and whether each is a given name or a surname.

    A title or a known given name begins a person's name wherever it stands among
    capitalised words; the capitalised words that follow it belong to it.
    """
    names: dict[str, str] = {}
    before, given, end, inside = "", "", -9, False
    for m in CAPITALISED.finditer(text):
        word = m.group()
        gap = text[end : m.start()] if m.start() - end < 3 else ""
        if not (gap in (" ", "-") or gap in (". ", ".", "'", "’") and (len(before) == 1 or before in TITLES)):
            given, inside = "", False
        if inside and word not in TITLES and len(word) > 1:  # an initial may stand between names
            names |= {given: "given"} if given else {}
            names[word] = "given" if word in GIVEN else "surname"
        if word in GIVEN or word in TITLES:
            given, inside = word if word in GIVEN else "", True
        before, end = word, m.end()
    return names


def emails_of(text: str) -> Iterator[tuple[int, int, str]]:
    """E-mail addresses, read backwards from each host, so that long runs of letters are passed once."""
    end = 0
    for m in HOST.finditer(text):
        begin = m.start()
        while begin > end and LOCAL.match(text, begin - 1):
            begin -= 1
        if begin < m.start():
            yield begin, m.end(), "email"
        end = m.end()


def entities_of(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each personal item, in order and apart."""
    found = []
    if "@" in text:
        found += emails_of(text)
    if re.search("[0-9]", text):
        found += [(*m.span(), m.lastgroup) for m in NUMBER.finditer(text)]
        found += [(*m.span(), "iban") for m in IBAN.finditer(text)]
        found += [(*m.span(), "secret") for m in SECRET.finditer(text)]
    names = names_of(text)
    if names:  # also where they stand alone later or earlier
        found += [(*m.span(), names[m.group()]) for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)", text)]
    apart, end = [], 0
    for a, b, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if a >= end:
            apart.append((a, b, kind))
            end = b
    return apart


def replaced(text: str, surrogates: Surrogates) -> tuple[str, int]:
    """The text with surrogates, and how many items were replaced.

    Should two different originals of one text meet in one surrogate all the same, the later
    one is permuted on until they differ.
    """
    out, end, taken = [], 0, {}
    found = entities_of(text)
    for a, b, kind in found:
        original = text[a:b]
        new = surrogates.of(kind, original)
        while taken.setdefault(new, original) != original:
            new = surrogates.shaped(kind, new)
        out += [text[end:a], new]
        end = b
    return "".join([*out, text[end:]]), len(found)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with surrogates in text, and n_replaced: the number of items replaced.

    Finds e-mail addresses, phone, card and social security numbers, IP addresses, IBANs,
    long secrets, and people named by a title or a known given name. Other columns stay;
    texts that are null or empty too, with 0 replaced. Repeated rows stay repeated. Whoever
    holds `key` can tell which surrogate an item gets, so it must be kept secret.
    """
    docs = docs.drop("n_replaced")
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in slices(batches, "text"):
            new = [(t, 0) if not t else replaced(t, surrogates) for t in batch.column("text").to_pylist()]
            text, n = pa.array([t for t, _ in new], pa.string()), pa.array([k for _, k in new], pa.int32())
            yield pa.RecordBatch.from_arrays([*(text if c == "text" else batch.column(c) for c in columns), n], [*columns, "n_replaced"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("n_replaced", IntegerType())]))
