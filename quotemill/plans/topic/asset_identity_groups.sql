SELECT symbol, group_symbol, group_size FROM identities
