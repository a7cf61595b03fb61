"""DuckDB reference SQL for the parts of the corpus query results that it can reproduce exactly."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace("text", "lower(text)")

EXACT_DUPLICATES = """
    select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
        doc_id = max(doc_id) over copies as kept, sha256(coalesce(text, '')) as text_sha256
    from documents window copies as (partition by coalesce(text, ''))"""

PLAIN_QUALITY_COUNTS = rf"""
    with texts as (
        select doc_id, coalesce(text, '') as text, {_WORDS} as words,
            list_filter(string_split(coalesce(text, ''), chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
        from documents
    ), windows as (
        select doc_id, place, count(*) over (partition by doc_id, gram) as found
        from (select doc_id, unnest(range(1, len(words) - 1)) as place,
            unnest([words[n:n + 2] for n in range(1, len(words) - 1)]) as gram from texts)
    ), covered as (
        select doc_id, count(distinct place + step) as repeated
        from windows, range(3) steps (step) where found > 1 group by doc_id
    )
    select doc_id, len(words) as n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(repeated, 0) as n_repeat_words,
        n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
    from texts left join covered using (doc_id)"""

SIMILARITY_CLUSTERS = f"""
    with recursive sets as (
        select doc_id, list_distinct(
            [hash(words[n:n + 4]) for n in range(1, greatest(len(words) - 3, 2))]) as shingles
        from (select doc_id, {_LOWER_WORDS} as words from documents) where len(words) > 0
    ), members as (
        select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
    ), links as (
        select a.doc_id, b.doc_id as other
        from members a join members b on a.shingle = b.shingle and a.doc_id <> b.doc_id
        group by a.doc_id, b.doc_id, a.size, b.size
        having 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached as (
        select doc_id, doc_id as other from documents
        union
        select reached.doc_id, links.other from reached join links on links.doc_id = reached.other
    )
    select doc_id, min(other) as class_id,
        (select count(*) from links where links.doc_id = reached.doc_id) as n_links
    from reached group by doc_id"""

BASE_LICENSE_PHRASES = r"""
    with texts as (
        select doc_id, regexp_extract_all(translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
        from documents
    ), places as (
        select doc_id, place, case
            when word in ('mit', 'apache') and lead(word) over onward = 'license' then word
            when word = 'general' and lead(word) over onward = 'public'
                and lead(word, 2) over onward = 'license' then 'gpl' end as label
        from (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts)
        window onward as (partition by doc_id order by place)
    )
    select doc_id, len(words) as n_words, count(label) as n_base,
        min(place) as first_word, max(place) as last_word,
        coalesce(string_agg(distinct label, ',' order by label), '') as base_labels
    from texts left join (from places where label is not null) using (doc_id)
    group by doc_id, len(words)"""

SOURCE_TARGETS = f"""
    with recursive sized as (
        select doc_id, source, len({_WORDS}) as size from documents
    ), sources as (
        select source, sum(size)::bigint as source_size,
            [3, 1, 2][(row_number() over (order by source nulls last) - 1) % 3 + 1] as weight
        from sized group by source
    ), offers as (
        select 0::double as per_weight
        union
        select (1.5 * sum(source_size) - sum(if(is_dry, 2 * source_size, 0)))
            / sum(weight) filter (not is_dry)
        from (select *, weight * per_weight > 2 * source_size as is_dry from sources, offers)
    )
    select doc_id, size, source_size,
        least(2 * source_size, weight * (select max(per_weight) from offers)) as target
    from sized join sources on sized.source is not distinct from sources.source"""
