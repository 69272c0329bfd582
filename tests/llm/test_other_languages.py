"""Quality rules keep clean texts in languages that have no reference."""

from ebbflow.llm import quality_rules

#: Written for this test.
TEXTS = {
    "it": """
Il mercato si tiene ogni sabato nella piazza vicino al fiume, e la gente del paese ci va
presto per comprare la frutta e il pane. Mia nonna dice che una volta i contadini arrivavano
con i carri e che il viaggio durava tutta la notte. Oggi arrivano con i camion, ma le voci
sono le stesse e il profumo del formaggio si sente ancora da lontano. Quando ero bambino non
mi piaceva alzarmi così presto, però mi piaceva tornare a casa con una borsa piena di
pesche. Adesso vado al mercato con i miei figli e spiego loro come si sceglie un melone. Non
è difficile: basta ascoltare il suono che fa quando lo si batte con le dita. Il venditore
ride sempre e ci regala qualche ciliegia, e poi beviamo un caffè al bar che sta all'angolo
della piazza.
""",
    "pl": """
W zeszłym roku postanowiliśmy odnowić stary dom, który stoi na skraju lasu. Dach przeciekał,
a okna nie chciały się zamykać, więc zimą było w nim bardzo zimno. Najpierw trzeba było
wymienić belki, bo niektóre były zupełnie spróchniałe. Sąsiad, który jest cieślą, pomógł nam
znaleźć dobre drewno i pokazał, jak je przyciąć. Praca trwała do jesieni i nie zawsze szła
tak, jak chcieliśmy, ale wieczorami siadaliśmy na ganku i patrzyliśmy na łąkę. Dzieci bawiły
się w ogrodzie, a pies spał pod jabłonią. Teraz w domu jest ciepło i sucho, a na ścianie w
kuchni wisi zdjęcie, na którym widać, jak to miejsce wyglądało przed remontem. Goście nie
mogą uwierzyć, że to ten sam dom, i pytają, ile to wszystko kosztowało.
""",
    "ru": """
Каждое утро он выходил из дома в семь часов и шёл к реке, потому что там было тихо и никто
не мешал ему думать. На мосту он останавливался и смотрел на воду, а потом шёл дальше, мимо
старой мельницы и сада. В саду росли яблони, и осенью весь берег пах яблоками. Однажды он
встретил там девочку, которая искала свою собаку. Они вместе обошли весь сад и нашли её у
мельницы, где она спала на солнце. С тех пор девочка часто приходила на мост, и он
рассказывал ей о том, как раньше по реке ходили большие лодки и как на них возили зерно в
город. Она слушала и не верила, что река была такой глубокой, но ей нравилось, как он об
этом говорит.
""",
    "tr": """
Köyün ortasında büyük bir çınar ağacı vardı ve herkes yaz akşamları onun altında otururdu.
Çocuklar ağacın çevresinde koşar, yaşlılar ise çay içip eski günleri anlatırdı. Bir gün
belediye yolu genişletmek istedi ve ağacın kesileceği söylendi. Bunun üzerine köylüler bir
araya geldi ve bir mektup yazdı. Mektupta bu ağacın üç yüz yıldır orada olduğu ve köyün bir
parçası olduğu yazıyordu. Sonunda yol ağacın yanından geçirildi ve ağaç yerinde kaldı. Şimdi
o ağacın altında küçük bir tahta var ve bu hikâye o tahtada yazıyor. Gelen herkes bu yazıyı
okuyor ve sonra ağacın altında bir çay içiyor.
""",
    "hi": """
गाँव के पास एक छोटी नदी है और उस नदी के किनारे एक पुराना मंदिर है। हर सुबह लोग नदी के पानी
से हाथ धोते हैं और फिर मंदिर में जाते हैं। मेरे दादा कहते हैं कि यह मंदिर बहुत पुराना है और
इसे गाँव के लोगों ने मिलकर बनाया था। बरसात के दिनों में नदी का पानी मंदिर की सीढ़ियों तक आ
जाता है और बच्चे वहाँ खेलते हैं। एक बार पानी इतना बढ़ गया कि गाँव का रास्ता बंद हो गया और
लोगों को नाव से जाना पड़ा। उस दिन के बाद गाँव के लोगों ने एक पुल बनाने का फैसला किया और अब
उस पुल से सब लोग आते और जाते हैं।
""",
}


def _verdicts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.row.doc_id: r for r in quality_rules.judge(docs).collect()}


def test_clean_texts_stay(spark):
    texts = [*TEXTS.values(), *(f"{a} {b}" for a in TEXTS.values() for b in TEXTS.values() if a != b)]
    found = _verdicts(spark, texts)
    assert [i for i, r in found.items() if not r.kept] == []
    assert any(r.profile_distance is not None for r in found.values())


def test_the_same_words_as_junk_go(spark):
    """Lists, shouting and words said over and over, made of the same texts."""
    texts = []
    for lang in ("it", "pl", "ru", "tr"):
        words = sorted(set(TEXTS[lang].replace(".", "").replace(",", "").split()))
        texts += [" | ".join(words), " ".join(w.upper() + "!!" for w in words),
                  " ".join(" ".join([w] * 7) for w in words[:12])]
    assert [i for i, r in _verdicts(spark, texts).items() if r.kept] == []


def test_profile_distance_matches_plain_counting(spark):
    import math
    from collections import Counter

    for text in TEXTS.values():
        words = text.lower().split()
        top = [n / len(words) for _, n in Counter(words).most_common(20)]
        want = [quality_rules.word_share(i + 1) for i in range(20)]
        pairs = list(zip([*top, 1 - sum(top)], [*want, 1 - sum(want)]))
        terms = [x * math.log2(2 * x / (a + b)) / 2 for a, b in pairs for x in (a, b) if x > 0]
        measured = _verdicts(spark, [text])[0].profile_distance
        assert measured is None or abs(measured - math.sqrt(sum(terms))) < 1e-9
