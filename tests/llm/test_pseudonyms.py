"""Pseudonyms keep their format, are one to one and can be turned back."""

from __future__ import annotations

from valora.llm.pseudonyms import _FOUND, Pseudonymizer, _luhn, _mod97, pseudonymize

# Made-up personal data: documentation addresses, test card numbers and the IBAN registry's examples.
TEXT = ("Call +1 (274) 555-9629 or 274-555-9629 on 2021-02-28, 31.12.1999 or 01/02/2003. Card 4111 1111 1111 1111, 4495114827612972. "
        "Mail Ann.Lee+x9@mail0.example.com from 192.0.2.17. IBAN DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.")
CLEAN = "Version 1.2.3 of 2021-13-45, 4111111111111112, 999.1.1.1, 12345, DE00 3704 0044 0532 0130 00, tel. 12, @home, 1.234.567"


def test_round_trip_and_equal_values_stay_equal(spark):
    rows = [(1, TEXT), (2, TEXT), (3, CLEAN), (4, None), (5, ""), (None, "x 192.0.2.17")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, replaced int")
    hidden = pseudonymize(docs, "k")
    got = {r.id: r for r in hidden.collect()}
    assert got[1].text == got[2].text != TEXT and got[1].replaced == 11
    assert (got[3].text, got[4].text, got[5].text) == (CLEAN, None, "")
    for value in ("555-9629", "2021-02-28", "4111 1111", "4495114827612972", "Ann.Lee", "192.0.2.17", "3704", "WEST"):
        assert value not in got[1].text
    assert "".join("9" if c.isdigit() else c for c in TEXT)[:38] == "".join("9" if c.isdigit() else c for c in got[1].text)[:38]
    back = pseudonymize(hidden, "k", id_column="id", restore=True)
    assert {(r.id, r.text) for r in back.collect()} == set(rows)
    assert pseudonymize(docs, "other").first().text != got[1].text


def test_permutation_is_one_to_one_and_check_digits_are_valid():
    names = Pseudonymizer("k")
    assert sorted(names.permute(i, 1000, "x") for i in range(1000)) == list(range(1000))
    assert _luhn(names._card("4111111111111111")) == 0 and _mod97(names._iban("GB82WEST12345698765432")) == 1


def test_values_next_to_other_digits_and_in_other_formats():
    # Made-up values: test card numbers, a social security number from an old advertisement, invented phone numbers.
    values = {
        "4111 1111 1111 1111 12/27": "12/27", "4111111111111111 123": " 123", "77 4111 1111 1111 1111": "77 ", "3782 822463 10005 1234": " 1234",
        "12/31/1999": "/", "02.28.2021": ".", "078-05-1120": "-", "+49 30 1234567": "+49 3", "+33 1 23 45 67 89": "+33 1 ", "+44 (0)20 7946 0958": "+44 (0)",
        "2021-02-28T10:00": "T10:00", "3/7/1999": "/", "3/17/1999": "/", "4155552671": "", "4111.1111.1111.1111": ".", "+14155552671": "+1",
        "BE68 5390 0754 7034 BIC GEBABEBB": " BIC GEBABEBB", "AT61 1904 3002 3457 3201 BIC": " BIC", "ES91 2100 0418 4502 0005 1332 TEL": " TEL",
        "0044 20 7946 0958": "004", "020 7946 0958": "020 ", "01 23 45 67 89": "01 ", "(030) 1234567": "(030) ", "030/1234567": "030/"}
    for i in range(40):
        hide, back = Pseudonymizer(f"k{i}"), Pseudonymizer(f"k{i}", restore=True)
        for value, kept in values.items():
            new = _FOUND.sub(hide.replace, f"a {value}, b")
            assert value not in new and kept in new and len(new) == len(value) + 5
            assert _FOUND.sub(back.replace, new) == f"a {value}, b"
    for other in ("000-12-3456", "666-12-3456", "12/32/1999", "13/13/2001", "1.02.345", "0.123456789", "05 apples", "2001-02"):
        assert _FOUND.sub(hide.replace, other) == other


def test_one_value_in_several_spellings_has_one_pseudonym():
    # Made-up values.
    digits = lambda text: "".join(c for c in text if c.isdigit())
    for i in range(40):
        hidden = lambda text: _FOUND.sub(Pseudonymizer(f"k{i}").replace, text)
        phones = [hidden(v) for v in ("415-555-2671", "(415) 555-2671", "+1 415 555 2671", "+14155552671", "4155552671")]
        assert len({digits(p)[-10:] for p in phones}) == 1
        year, month, day = hidden("2024-01-25").split("-")
        assert hidden("01/25/2024") == f"{month}/{day}/{year}" and hidden("25.1.2024") == f"{day}.{int(month)}.{year}"
        assert hidden("AB12 4111 1111 1111 1111").startswith("AB12 ") and "4111 1111" not in hidden("AB12 4111 1111 1111 1111")


def test_many_rows_odd_rows_and_none(spark):
    # Made-up values: repeated ids, a long text and an empty table.
    docs = spark.createDataFrame([(1, "x 192.0.2.17"), (1, "x 192.0.2.17"), (1, "y"), (2, "word 192.0.2.17 " * 50_000)], "doc_id long, text string")
    got = pseudonymize(docs, "k").collect()
    assert sorted(r.replaced for r in got) == [0, 1, 1, 50_000] and not any("192.0.2.17" in r.text for r in got)
    assert pseudonymize(docs.limit(0), "k").collect() == []
