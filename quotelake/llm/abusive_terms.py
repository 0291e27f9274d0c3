"""A small seed lexicon of abusive terms in four languages, for corpora with few or no labels."""

# Insults, profanity and hostile phrases that are rarely benign. A trailing `*` marks a prefix.
_EXPLICIT_TERMS = {
    "en": """
        arsehole*, asshole*, bastard*, bitch*, bonehead*, braindead, brainless, buffoon*, bullshit*,
        cretin*, dickhead*, dimwit*, dipshit*, douchebag*, drop dead, dumbass*, fuck*, go to hell,
        halfwit*, i hate you, idiot*, imbecil*, jackass*, kill yourself, lowlife*, moron*,
        motherfuck*, nitwit*, nobody likes you, numbskull*, piss off, screw you, scumbag*, shit,
        shithead*, shitty, shut up, slut, sluts, stupid*, twat, twats, wanker*, waste of space,
        whore, whores, you suck""",
    "de": """
        arschloch*, blödmann*, drecksau, dreckskerl*, dummkopf*, fick dich, halt die fresse,
        halt die klappe, halts maul, hurensohn*, ich hasse dich, mistkerl*, miststück*, scheiß*,
        schlampe, schwachkopf*, trottel, verpiss dich, vollidiot*, vollpfosten, wichser*""",
    "es": """
        cabrón*, cállate, estúpid*, gilipollas, malparid*, mierda, muérete, pendej*, puta, putas,
        que te jodan, te odio""",
    "fr": """
        abruti, abrutie, abrutis, connard*, connasse*, enculé*, enfoiré*, fils de pute, je te hais,
        merde, putain, salaud*, salopard*, salope, salopes, ta gueule, tais-toi,
        va te faire foutre""",
}

# Words that are often insults but also have benign uses.
_AMBIGUOUS_TERMS = {
    "en": """
        clown, clowns, coward*, crap, crappy, creep, creeps, damn, degenerate*, disgusting, dumb,
        filth, filthy, fool, fools, freak, freaks, garbage, ignorant, incompetent, jerk, jerks,
        liar, liars, loser, losers, lunatic*, pathetic, scum, trash, ugly, useless, vermin, vile,
        worthless""",
    "de": """
        abschaum, bescheuert*, blöd, dämlich*, depp, dumm, ekelhaft*, erbärmlich*, feigling*,
        lügner*, nutzlos*, versager*, widerlich*""",
    "es": "asqueros*, cobarde*, escoria, inútil, mentiros*, patétic*, payaso*, perdedor*, tonto",
    "fr": "débile, dégueulasse*, menteur*, minable*, ordure, pathétique*, raclure*, vermine",
}


def get_abusive_terms(*languages: str) -> dict[str, float]:
    """Return a term-to-weight mapping for the given languages (`en`, `de`, `es` or `fr`)."""
    return {
        term.strip(): weight
        for terms, weight in ((_EXPLICIT_TERMS, 1.0), (_AMBIGUOUS_TERMS, 0.4))
        for language in languages
        for term in terms[language].split(",")
    }


ABUSIVE_TERMS = get_abusive_terms(*_EXPLICIT_TERMS)
