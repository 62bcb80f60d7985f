xor(4294967295, list_reduce(
    [4294967295] || flatten([
        [('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
        FOR byte IN regexp_extract_all(hex(encode(word)), '..')
    ]),
    lambda state, input: xor(xor(state, input) >> 1, (xor(state, input) & 1) * 3988292384)
))
