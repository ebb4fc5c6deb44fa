"""Gazetteers for PII detection. The tagger uses the word class as a feature to generalise across each list."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Amanda Ana Andrea Andreas Andrew Ann Anna Anne Anthony Antonio Barbara Brian Camille Carlos
    Carmen Catherine Charles Charlotte Chloé Christian Christine Christopher Claire Claudia Daniel David Diego
    Edward Elena Elizabeth Emily Emma Eric Francisco Françoise Frank George Hans Helen Henry Isabel Isabelle Jack
    Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Julie Jürgen Karen Karl Kevin
    Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria María Marie Martin Mary Matthew Michael
    Michel Michelle Miguel Monika Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia Patrick Paul Pedro
    Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Sabine Sandra Sarah Sofía Sophie Stefan Stephen
    Susan Susanne Thomas Ursula William Wolfgang
""".split()
# Month names in the same four languages.
MONTHS = """
    January February March April May June July August September October November December
    Januar Februar März Mai Juni Juli Oktober Dezember
    janvier février mars avril mai juin juillet août septembre octobre novembre décembre
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()
# Street suffixes and honorifics.
STREETS = "Avenue Boulevard Close Court Drive Lane Place Road Square Street Terrace Way".split()
TITLES = "Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Sr Sra".split()

CLASS_BY_WORD = {
    word: word_class
    for word_class, words in {
        "given": GIVEN_NAMES,
        "month": MONTHS,
        "street": STREETS,
        "title": TITLES,
    }.items()
    for word in words
}
