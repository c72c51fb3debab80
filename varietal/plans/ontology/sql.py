"""DuckDB SQL equivalents of the knowledge graph queries, over views named after the input tables."""

_STATEMENT = "s, p, o_kind, o_lex, o_datatype, o_lang"

_GRAPH = r"""
WITH RECURSIVE quads AS (
    SELECT DISTINCT *, (o_kind, o_lex, o_datatype, o_lang) AS term,
           CASE WHEN o_kind = 'literal'
                 AND regexp_full_match(o_lex, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN o_lex::DOUBLE END AS number
    FROM kg_triples),
g AS (FROM quads WHERE graph_name = 'company'),
articles AS (FROM quads WHERE graph_name = 'encyclopedia'),
items AS (FROM quads WHERE graph_name = 'factbase'),
ax AS (SELECT s, p, o_lex AS o FROM quads WHERE graph_name = 'axioms' AND o_kind = 'iri'),
links AS (SELECT s, p, o_lex AS o FROM g WHERE o_kind = 'iri'),
stated AS (SELECT DISTINCT s AS entity, o AS class_name FROM links WHERE p = 'rdf:type'),
types AS (
    FROM stated
    UNION SELECT entity, o FROM types JOIN ax ON s = class_name AND p = 'rdfs:subClassOf')
"""


def _is_member_sql(entity: str, class_name: str) -> str:
    return f"EXISTS (FROM types t WHERE t.entity = {entity} AND t.class_name = {class_name})"


def _iri_statement_sql(subject: str, predicate: str, target: str) -> str:
    return f"SELECT {subject}, {predicate}, 'iri', {target}, '', ''"


COMPANY_STATEMENTS = f"{_GRAPH} SELECT {_STATEMENT} FROM g"

SUPERTYPES = f"""{_GRAPH}
SELECT entity, class_name, stated.entity IS NOT NULL AS stated
FROM types LEFT JOIN stated USING (entity, class_name)
"""

MISSING_REVERSE_LINKS = f"""{_GRAPH},
mirrors AS (
    SELECT s AS p, o AS mirror FROM ax WHERE p = 'owl:inverseOf'
    UNION SELECT o, s FROM ax WHERE p = 'owl:inverseOf'
    UNION SELECT s, s FROM ax WHERE p = 'rdf:type' AND o = 'owl:SymmetricProperty')
SELECT o AS s, mirror AS p, s AS o FROM links JOIN mirrors USING (p) EXCEPT FROM links
"""

DOMAIN_RANGE_TYPES = f"""{_GRAPH}
SELECT entity, class_name, stated.entity IS NOT NULL AS stated
FROM (SELECT g.s AS entity, ax.o AS class_name FROM g JOIN ax ON ax.s = g.p AND ax.p = 'rdfs:domain'
      UNION SELECT links.o, ax.o FROM links JOIN ax ON ax.s = links.p AND ax.p = 'rdfs:range')
LEFT JOIN stated USING (entity, class_name)
"""

SAME_AS_COMPONENTS = f"""{_GRAPH},
same AS (
    SELECT s, o FROM links WHERE p = 'owl:sameAs'
    UNION SELECT o, s FROM links WHERE p = 'owl:sameAs'),
reach AS (
    SELECT s AS iri, s AS reached FROM same UNION SELECT iri, o FROM reach JOIN same ON s = reached)
SELECT iri, min(reached) AS canonical_iri, count(*) AS member_count FROM reach GROUP BY iri
"""

CANONICAL_GRAPH = f"""{_GRAPH},
ids AS ({SAME_AS_COMPONENTS})
SELECT DISTINCT coalesce(a.canonical_iri, s) AS s, p, o_kind,
       coalesce(b.canonical_iri, o_lex) AS o_lex, o_datatype, o_lang
FROM g LEFT JOIN ids a ON a.iri = s LEFT JOIN ids b ON b.iri = if(o_kind = 'iri', o_lex, NULL)
WHERE p <> 'owl:sameAs'
"""

FUNCTIONAL_VIOLATIONS = f"""{_GRAPH}
SELECT s, p, count(*) AS value_count FROM g
WHERE p IN (SELECT s FROM ax WHERE p = 'rdf:type' AND o = 'owl:FunctionalProperty')
GROUP BY s, p HAVING count(*) > 1
"""

IRREFLEXIVE_VIOLATIONS = f"""{_GRAPH}
SELECT DISTINCT s, p FROM links
WHERE s = o AND p IN (SELECT s FROM ax WHERE p = 'rdf:type' AND o = 'owl:IrreflexiveProperty')
"""

DOMAIN_RANGE_VIOLATIONS = f"""{_GRAPH},
checks AS (SELECT g.*, ax.p AS kind, ax.o AS wanted FROM g JOIN ax ON ax.s = g.p)
SELECT {_STATEMENT}, 'domain' AS problem FROM checks WHERE kind = 'ax:domainAnyOf'
GROUP BY ALL HAVING NOT bool_or({_is_member_sql("s", "wanted")})
UNION SELECT {_STATEMENT}, 'range' FROM checks WHERE kind = 'ax:rangeAnyOf'
GROUP BY ALL HAVING NOT bool_or(o_kind = 'iri' AND {_is_member_sql("o_lex", "wanted")})
UNION SELECT {_STATEMENT}, 'range' FROM checks WHERE kind = 'rdfs:range' AND o_kind = 'literal'
UNION SELECT {_STATEMENT}, 'datatype' FROM checks
WHERE kind = 'ax:datatype' AND NOT (o_kind = 'literal' AND wanted IN ('rdfs:Literal', o_datatype))
"""

COFFEEHOUSE_RULE_CLASSES = f"""{_GRAPH}
SELECT DISTINCT s AS company, CASE
    WHEN p = 'di:revenue' AND number >= 10000000 THEN 'di:mostProfitableCaffeeHouse'
    WHEN p = 'di:numberOfEmployees' AND number > 1500 AND number < 7000
        THEN 'di:largeCoffeeEnterprise'
    WHEN p = 'di:numberOfLocations' AND number > 100 THEN 'di:coffeeHouseChains' END AS class_name
FROM g WHERE class_name IS NOT NULL AND {_is_member_sql("s", "'di:Coffeehouse'")}
"""

BREWERY_RULE_CLASSES = f"""{_GRAPH}
FROM (SELECT s AS company, CASE
          WHEN p = 'di:foundingYear' AND number <= 1935 THEN 'di:retroBrewery'
          WHEN p = 'di:numberOfEmployees' AND number > 500 THEN 'di:mediumBreweryEnterprise'
          WHEN p = 'di:stockExchange' THEN 'di:listedBrewery'
          WHEN p = 'di:hasParentCompany' THEN 'di:breweryParentCompany'
          WHEN p = 'di:hasSubsidiary' THEN 'di:brewerySubsidiary' END AS class_name
      FROM g
      UNION SELECT o, 'di:breweryParentCompany' FROM links WHERE p = 'di:isParentCompanyof')
WHERE class_name IS NOT NULL AND {_is_member_sql("company", "'di:brewery'")}
"""


def _shared_value_sql(predicate: str, *classes: str) -> str:
    return f"""{_GRAPH},
holders AS (
    SELECT s, term, class_name FROM g JOIN types ON entity = s
    WHERE p = '{predicate}' AND class_name IN {list(classes)})
SELECT DISTINCT a.s AS company, b.s AS other_company
FROM holders a JOIN holders b USING (term, class_name) WHERE a.s <> b.s
"""


COMPETITOR_PAIRS = _shared_value_sql("di:offersProduct", "di:Coffeehouse", "di:brewery")

SHARED_COUNTRY_PAIRS = _shared_value_sql("di:hasHeadquartersInCountry", "di:brewery")

SHARED_CITY_PAIRS = _shared_value_sql("di:hasHeadquartersInCity", "di:industry")

SIBLING_PAIRS = f"""{_GRAPH},
parents AS (
    SELECT s AS child, o AS parent FROM links WHERE p = 'di:hasParentCompany'
    UNION SELECT o, s FROM links WHERE p = 'di:isParentCompanyof')
SELECT DISTINCT a.child AS company, b.child AS other_company
FROM parents a JOIN parents b USING (parent) WHERE a.child <> b.child
"""

DERIVED_LINKS = f"""
FROM ({MISSING_REVERSE_LINKS})
UNION SELECT company, 'di:competesWith', other_company FROM ({COMPETITOR_PAIRS})
UNION SELECT company, 'di:hasSharedHqCountry', other_company FROM ({SHARED_COUNTRY_PAIRS})
UNION SELECT company, 'di:hasSharedHqCity', other_company FROM ({SHARED_CITY_PAIRS})
UNION SELECT company, 'di:hasSiblingCompany', other_company FROM ({SIBLING_PAIRS})
"""

DEFINED_CLASSES = f"""{_GRAPH}
SELECT DISTINCT l.s AS entity, base.s AS class_name
FROM ax base
JOIN ax link ON link.s = base.s AND link.p = 'owl:onProperty'
JOIN ax target ON target.s = base.s AND target.p = 'owl:someValuesFrom'
JOIN (FROM links UNION FROM ({DERIVED_LINKS})) l ON l.p = link.o
WHERE base.p = 'ax:baseClass' AND {_is_member_sql("l.s", "base.o")} AND {_is_member_sql("l.o", "target.o")}
"""

# One inference step. Applying it to the company graph until a fixpoint gives the materialized graph.
ONE_STEP_CONSEQUENCES = f"""
{_iri_statement_sql("entity", "'rdf:type'", "class_name")}
FROM (SELECT entity, class_name FROM ({SUPERTYPES})
      UNION SELECT entity, class_name FROM ({DOMAIN_RANGE_TYPES})
      UNION FROM ({COFFEEHOUSE_RULE_CLASSES}) UNION FROM ({BREWERY_RULE_CLASSES})
      UNION FROM ({DEFINED_CLASSES}))
UNION {_iri_statement_sql("s", "p", "o")} FROM ({DERIVED_LINKS})
"""

_NAMED_COFFEEHOUSES = """
names AS (
    SELECT s, o_lex AS company_name FROM articles WHERE p = 'foaf:name' AND o_lex <> '' AND s IN (
        SELECT s FROM articles
        WHERE p = 'dbpo:industry' AND o_kind = 'iri' AND o_lex = 'dbpr:Coffeehouse'))
"""

COFFEEHOUSE_MATCHES = f"""{_GRAPH}, {_NAMED_COFFEEHOUSES}
SELECT s AS company, company_name, founder, city FROM names
LEFT JOIN (SELECT s, o_lex AS founder FROM articles
           WHERE p = 'dbpp:founders' OR (p = 'dbpp:founder' AND o_kind = 'literal')) USING (s)
LEFT JOIN (SELECT s, o_lex AS city FROM articles
           WHERE p IN ('dbpp:hqLocationCity', 'dbpo:location') AND o_kind = 'iri') USING (s)
"""

MAPPED_COFFEEHOUSES = f"""{_GRAPH}, {_NAMED_COFFEEHOUSES},
facts AS (
    FROM articles JOIN (VALUES
        ('foaf:name', 'companyName', NULL, NULL),
        ('dbpp:founder', 'founderName', 'literal', NULL),
        ('dbpp:founders', 'founderName', NULL, NULL),
        ('dbpo:numberOfLocations', 'numberOfLocations', NULL, NULL),
        ('dbpo:numberOfEmployees', 'numberOfEmployees', NULL, NULL),
        ('dbpo:foundingYear', 'foundingYear', NULL, NULL),
        ('dbpp:homepage', 'homePageURL', NULL, NULL),
        ('dbpo:parentCompany', 'hasParentCompany', NULL, 'parentCompany'),
        ('dbpo:subsidiary', 'hasSubsidiary', NULL, 'subsidiary'),
        ('dbpp:hqLocationCity', 'hasHeadquartersInCity', 'iri', 'hqLocationCity'),
        ('dbpo:location', 'hasHeadquartersInCity', 'iri', 'hqLocationCity'),
        ('dbpp:hqLocationCountry', 'hasHeadquartersInCountry', 'iri', 'hqLocationCountry'),
        ('dbpp:areaServed', 'operatesIn', 'iri', 'areaServed'),
        ('dbpo:product', 'offersProduct', 'iri', 'products'),
        ('dbpp:products', 'offersProduct', 'iri', 'products')) m(p, target, kind, class) USING (p)
    WHERE s IN (SELECT s FROM names) AND o_kind = coalesce(kind, o_kind)
          AND NOT (p = 'foaf:name' AND o_lex = ''))
SELECT s, 'di:' || target AS p, o_kind, o_lex, o_datatype, o_lang FROM facts
UNION {_iri_statement_sql("o_lex", "'rdf:type'", "'di:' || class")} FROM facts
WHERE o_kind = 'iri' AND class IS NOT NULL
UNION {_iri_statement_sql("s", "'rdf:type'", "'di:Coffeehouse'")} FROM names
UNION SELECT s, 'di:revenue', 'literal', o_lex, 'xsd:double', '' FROM articles
WHERE p = 'dbpo:revenue' AND number IS NOT NULL AND s IN (SELECT s FROM names)
"""

MAPPED_BREWERIES = f"""{_GRAPH},
names AS (
    SELECT *, 'di:' || replace(o_lex, ' ', '_') AS minted FROM items
    WHERE p = 'rdfs:label' AND o_kind = 'literal' AND o_lang = 'en'),
breweries AS (
    FROM names WHERE s IN (
        SELECT s FROM items WHERE p = 'wdt:P452' AND o_kind = 'iri' AND o_lex = 'wd:Q131734')),
facts AS (SELECT minted AS company, items.* FROM breweries JOIN items USING (s)),
named AS (
    SELECT company, facts.p AS source, names.* FROM facts JOIN names ON names.s = facts.o_lex
    WHERE facts.o_kind = 'iri'),
linked AS (
    FROM named JOIN (VALUES
        ('wdt:P17', 'di:hasHeadquartersInCountry', 'di:hqLocationCountry'),
        ('wdt:P159', 'di:hasHeadquartersInCity', 'di:hqLocationCity'),
        ('wdt:P749', 'di:hasParentCompany', 'di:parentCompany'),
        ('wdt:P355', 'di:hasSubsidiary', 'di:subsidiary'),
        ('wdt:P1056', 'di:offersProduct', 'di:products')) m(source, target, class) USING (source))
SELECT minted AS s, 'di:companyName' AS p, o_kind, o_lex, o_datatype, o_lang FROM breweries
UNION {_iri_statement_sql("minted", "'rdf:type'", "'di:brewery'")} FROM breweries
UNION {_iri_statement_sql("minted", "'owl:sameAs'", "s")} FROM breweries
UNION SELECT company, if(p = 'wdt:P856', 'di:homePageURL', 'di:numberOfEmployees'),
             o_kind, o_lex, o_datatype, o_lang
FROM facts WHERE p IN ('wdt:P1128', 'wdt:P856')
UNION SELECT company, 'di:foundingYear', 'literal', o_lex[:4]::INT::TEXT, 'xsd:gYear', '' FROM facts
WHERE p = 'wdt:P571' AND o_kind = 'literal'
      AND regexp_matches(o_lex, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
UNION SELECT company, 'di:stockExchange', o_kind, o_lex, o_datatype, o_lang FROM named
WHERE source = 'wdt:P414'
UNION {_iri_statement_sql("company", "target", "minted")} FROM linked
UNION {_iri_statement_sql("minted", "'rdf:type'", "class")} FROM linked
UNION {_iri_statement_sql("minted", "'owl:sameAs'", "s")} FROM linked
"""

MAPPED_SOURCES = f"FROM ({MAPPED_COFFEEHOUSES}) UNION FROM ({MAPPED_BREWERIES})"

POPULATED_GRAPH = f"""
SELECT {_STATEMENT} FROM kg_triples WHERE graph_name IN ('axioms', 'company')
UNION {MAPPED_SOURCES}
"""


def _having(alias: str, predicate: str) -> str:
    return f"JOIN g {alias} ON {alias}.s = entity AND {alias}.p = '{predicate}'"


COFFEEHOUSES_BY_REVENUE = f"""{_GRAPH}
SELECT n.o_lex AS company_name, r.o_lex AS revenue_text, r.number AS revenue,
       rank() OVER (ORDER BY r.number DESC NULLS LAST) AS place
FROM stated {_having("n", "di:companyName")} {_having("r", "di:revenue")}
WHERE class_name = 'di:Coffeehouse' GROUP BY n.term, r.term, n.o_lex, r.o_lex, r.number
"""

MULTI_LISTED_BREWERIES = f"""{_GRAPH}
SELECT n.o_lex AS company_name, n.o_lang AS name_lang, count(*) AS listing_count,
       min(c.o_lex) AS country
FROM stated {_having("n", "di:companyName")} {_having("x", "di:stockExchange")}
{_having("c", "di:hasHeadquartersInCountry")}
WHERE class_name = 'di:brewery' GROUP BY n.term, n.o_lex, n.o_lang HAVING count(*) > 1
"""

ESTABLISHED_EMPLOYERS = f"""{_GRAPH}
SELECT n.o_lex AS company_name, y.o_lex AS founding_year, e.number AS employees,
       h.o_lex AS home_page, rank() OVER (ORDER BY e.number DESC) AS place
FROM stated {_having("n", "di:companyName")} {_having("y", "di:foundingYear")}
{_having("e", "di:numberOfEmployees")} {_having("h", "di:homePageURL")}
WHERE class_name IN ('di:Coffeehouse', 'di:brewery') AND y.number < 2003 AND e.number >= 100
GROUP BY n.term, y.term, e.term, h.term, n.o_lex, y.o_lex, e.number, h.o_lex
"""
