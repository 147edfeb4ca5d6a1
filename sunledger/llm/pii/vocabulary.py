"""Lowercase context words for PII detection, grouped by class. The model learns the weights of each class."""

WORD_CLASSES = {
    # Honorifics in English, German, French and Spanish.
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra".split(),
    # Words that often directly precede a person's name.
    "naming": "name named dear hi hello regards sincerely signed author attn patient applicant nom nombre".split(),
    # Common given names that are not also ordinary words.
    "given": (
        "ahmed alice anna carlos david elena emily emma fatima hans james jennifer john juan julia laura luis maria "
        "mary michael mohammed olivia paul peter pierre priya robert sarah sofia susan thomas william"
    ).split(),
    # Cue words for a username, a personal number, a date of birth or a home address.
    "login": "username login handle userid nickname benutzername".split(),
    "numbering": "ssn passport account iban phone tel telephone mobile fax call telefon téléphone teléfono".split(),
    "birth": "born birth birthday dob geboren née nacido nacida".split(),
    "dwelling": "lives resides address adresse dirección".split(),
    # Parts of street names and dates.
    "street": "street road avenue lane drive boulevard crescent ave blvd".split(),
    "month": "january february march april may june july august september october november december".split(),
    # Filler words that may appear between a cue word and the PII value.
    "filler": "is was at on no number".split(),
    # Frequent words that are capitalised only because of their position in a sentence.
    "common": (
        "the and of to in it this that for with we he she they you but all team world der die das und le la les el los"
    ).split(),
}
