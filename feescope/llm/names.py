"""Reference data for detecting and replacing personal names."""

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Aisha Alice Amanda Amy Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Margaret Maria María Marie Mary Michelle Monika Olivia Patricia Priya Sabine Sarah
        Sophie Susan
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Ahmed Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward François
        George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael
        Miguel Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William
        Wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("GREEK", MALE): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    ("ARABIC", FEMALE): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("ARABIC", MALE): "إبراهيم أحمد خالد محمد مصطفى يوسف".split(),
    ("DEVANAGARI", FEMALE): "अनीता दीपिका नेहा प्रिया सुनीता".split(),
    ("DEVANAGARI", MALE): "अमित राजेश राहुल संजय सुरेश".split(),
}

# Honorific -> type of the given name that follows it. Gender-neutral titles fall back to SURNAME.
TITLES = {
    **dict.fromkeys(
        "Frau Madame Mlle Mme Mrs Ms Señora Sra Srta Г-жа Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys(
        "Herr Herrn Monsieur Mr Señor Sr Г-н Господин Κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), SURNAME),
}

# Gender-specific suffixes for synthetic given names.
GIVEN_NAME_ENDINGS = {
    ("LATIN", FEMALE): ("a", "ia", "ina", "ette"),
    ("LATIN", MALE): ("o", "us", "an", "bert"),
    ("CYRILLIC", FEMALE): ("а", "ия", "ина"),
    ("CYRILLIC", MALE): ("ий", "ей", "слав"),
    ("GREEK", FEMALE): ("ία", "ίνα", "ούλα"),
    ("GREEK", MALE): ("ος", "ης", "ας"),
    ("ARABIC", FEMALE): ("ة", "ى"),
    ("ARABIC", MALE): ("د", "م"),
    ("DEVANAGARI", FEMALE): ("ा", "िका"),
    ("DEVANAGARI", MALE): ("ेश", "ित"),
}

# Surname suffixes that indicate gender.
SURNAME_ENDINGS = tuple(
    "ov ova ev eva ski ska ов ова ев ева ин ина ский ская ος ης ου".split()
)

# Script -> (vowels, consonants) used to generate synthetic words.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιο", "βγδζθκλμνπρτφχ"),
    "ARABIC": ("اوي", "بتجحدرزسشعفقكلمن"),
    "DEVANAGARI": ("ािीुेो", "कगचजतदनपबमरलवस"),
}


def detect_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
