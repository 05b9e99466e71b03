-- An expression: the distinct words of title that have at least four characters.
list_distinct([word FOR word IN {{title_words}} IF length(word) >= 4])
