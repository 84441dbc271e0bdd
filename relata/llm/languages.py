"""Frequent words by language, which tell running prose and its language."""

#: The most frequent short words of each language's prose, in lower case.
FREQUENT_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this are from or an have not",
    "de": "der die das und ist von den mit zu im ein eine nicht auf für als auch dem des sich",
    "fr": "le la les des et est un une dans que qui pour pas sur au avec du en ce",
    "es": "el los las de y es una con por para se su lo del que en la un no",
    "it": "il di che è la per un non una sono con del si da come le dei nel alla gli",
    "pt": "o de que e do da em um para com não uma os no se na por mais as dos",
    "nl": "de het een van en is dat op te in niet met voor zijn er aan ook als bij om",
    "sv": "och att det som en på är av för med den till inte har de ett om var men sig",
    "da": "og i at det er en til af på for med der den ikke de som har et et var",
    "pl": "i w nie na się z do to że jest o jak po co tak za od ale przez dla",
    "cs": "a se v na je že to s z do o i ve jako za by pro jsem ale si",
    "fi": "ja on ei että se oli hän mutta ovat kun niin myös joka tai jos vain ole mitä sen en",
    "hu": "a az és hogy nem egy is ez volt van meg de csak már mint azt még ki ha el",
    "tr": "ve bir bu da de için ile ne çok daha gibi ama olarak en kadar o var sonra mi ki",
    "id": "yang dan di ini itu dengan untuk dari dalam tidak akan pada juga ke karena ada oleh saya atau bisa",
    "vi": "và của là có không được trong cho người một những với các đã này để khi đến về ở",
    "ru": "и в не на что он с как это но по к из у за от так же для был",
    "uk": "і в не на що з як це до та у за але від так про для був його які",
    "el": "και το να του η της με που την από για είναι στο ότι θα τα δεν οι ο σε",
    "ar": "في من على أن إلى عن التي الذي هذا هذه مع كان لا ما أو و بين كل قد ذلك",
    "he": "של את על לא זה הוא עם כי גם או היא אני מה אל יש כל אם היה אבל רק",
    "hi": "के है में की और से को का पर यह कि एक नहीं था ने भी हैं इस लिए तो",
}
