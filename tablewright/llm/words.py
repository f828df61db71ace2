"""Words that are common in source code and its documentation, the most common ones last."""

WORDS = """
folder folded filled fairly engine edited duplex cygwin corner affect absent tried theme shcha sends quick power pause
owner month marks helps forms dumps chmod basis align yielded wnohang wanted upgrade unwrap typed turns truediv
trouble topmost timer third thereof terms tearoff tatweel targets tabsize stats spawned sigkill serve series screen
saves rowspan reused reuse retain reports reply renamed reduced readers reaches rdonly ranges quoting quopri quite
profits proceed primary popular popitem phrase peters people patch pardir packed overlap outfile onerror oldest
nearest msvcrt monitor moment maxlen maximal marking manages maksura looked located lineend linear levels launch
labels klass joined isascii invert intact inline hooks haven guido gather fnmatch flatten falling factor express
exposed exports expires exceed examine epoch entity effort easily devices denied courier copying cookie commit closer
closefd clone chance careful border behaves authors aspects among altsep alter alone yview usual stops meant guard
fstat fname barry strong slower sendto saving region refers queues parses naming manual liable hebrew forces dotall
digest clause canvas apache world whereas welcome upsilon trivial triples towards theta symbols speedup sigterm
seeking scope schemes rounded rewrite resumes reraise reflect profile printer popup parties parents opposed operand
opcodes omicron measure matcher marbuta lozenge loops lookups loads links lengths legal justify january ioerror
indents improve ident hashlib folding flushed fitness finders extends english endings emulate doctype dealing copyreg
closest calltip awaited appends altered affects advance wrappers whence utils urllib unusable union tracking thorn
succeeds subparts specials somewhat solution simulate simplify sigma shown shortest sections sample samefile rossum
rendered relief reads precedes portable obtain numero movement mostly managing lowest locks leftmost joinable interior
interact inspired iconname hello harmless happened getpwnam getlines gamma former flushing filtered executes excluded
exceeded estimate equality encoders distinct displays differ defect decoders declared debugobj deadlock datatype
dangling contexts const computer compares click center canceled calcsize caches builds breve branch atexit argtypes
answer waiters unquote unbound unblock trick tracing throw tells symlink summary storage sorting solaris sleep showing
shorter segment roughly respect query pickler outputs obvious nonzero natural minutes merge keeps inverse indexes
holding helpful granted front findall encodes editing differs dicts delayed defects damages comes clicked cleaned
caution barrier arising yields viewer unbind tested tables shutil opener opcode kernel iobase interp finder export
dotted divide compat belong attach arabic winfo share rlock moved mixed flist along username unsigned unlocked
timeouts strerror straight stopping shutting recvfrom recently prepared practice populate parallel official notified
multiply maintype listener likewise leftover keepends interval fromlist fromkeys filepath february evaluate enclosed
cleaning classify archives affected adjusted white weight unpacking typical toggle timedelta thousands takefocus
stopped speed spawn sources simpler shorthand reproduce referring reentrant reachable procedure primitive placed
permitted omega older offsets multipart mtime minor metavar markers mapped macosx loading listen limits launching
joining issued isspace islink intrinsic interpret internals inserting injection increases hidden hexdigest guess
fullmatch floats fileobj fetch excluding evaluates evaluated enclosing emitted effects dialytika detection describes
credits counts computing color chosen choice causing caused carefully callers caching begins aware awaitable audit
android acquiring accessing wants trace tasks seems notes nargs holds cycle attrs winapi safely reject pseudo period
matter legacy inputs german endian depend ctypes couldn assign waitpid verified syscall strftime storing segments
scripts rfind reliable refer recurse records rebuild realpath readlink proto preceded pointer parsers operate obsolete
notation nesting mixin minimal mille marshal logic isdigit inherits indexing implies highest fully finditer executor
escapes enables depth deleting datagram counting conform conflict combined combine codes archive approach allocate
adapted wraps workaround warsaw waiter violation users unrelated unmodified unlike unbounded twice turned tries track
tokens threshold symbol surrogate superclass summation substring sticky splitdrive socketpair shade serialize
separating scheme requiring reporting repeat reload registers redirected receiving qualified propagated preventing
presumably preserves preference percolator passes ourselves ogonek often negligence modifying methodname mandatory
major linux light isfunction isdisjoint interested immediate hopefully hettinger groupdict getopt getnewargs getbuffer
forkserver forbidden exited establish displaying delimited decorated cumulative cover correction controlled contiguous
combining columnspan colors collapsed byteorder basically alpha allocated alignment acceptable variant updates tracker
succeed slice slash signals serving servers sense round restart reduces raymond protect portion popleft pickled
pathsep logical iterate inner forking filters exceeds dotless doctest deque columns closure caron bounded blocked
bases backlog apple aborted yielding withdraw timezone symlinks supply suffixes subtract stdlib static sensible
removing remain pretty patterns password notice mutually getcwd forget detail designed decide cursor closes choose
calendar avoids atomic applying advanced adjust activate ufffe trade tools rules greek abort wakeup underscores triple
trigger treat transient sysconfig subtraction subclassing states somewhere situation singleton showwarning setter
sendall semaphore selectors reprlib removes removal reconstruct raising programming producing primarily prepended
prepend preparation positions populated pieces perky payload paragraph oudkerk notify multi matched magic idletasks
higher hierarchy going gethostname frames finding expressed expansion exhausted ensures eliminating early dynamic
differently devnull delegator delattr deiconify defaultdict dataclasses daemon cycles customize curdir converter
configuring completes colorizer clients chunks certificate callables buttons buffers breaks beyond automatic
approximate andre anchor ambiguous advertising advantage actions whatsoever waitstatus terminates surrogates
submodules separately scheduling remotecall relatively preserving pertaining persistent maintained linenumber
invalidate introduced inheriting fractional duplicated delimiters correspond checkcache capability cancelling
boundaries attempting assumption adirectory winerror updating supposed strictly shortcut readonly proxy mismatch
invoking indirect importer exitcode delegate debugger contract colorize boundary usable resume rename prefer pragma
policy invoke giving divmod dedent copies subtype service param occur listing linesep history exact delitem compact
applies alive aliases abcmeta verify typing taking substitution subset subdirectory signed restrictions responses
removeprefix recognize propagate prints preserved operators looks localtime listening linestart iterating isidentifier
installation insertion initially icelandic focus exitpriority existence elsewhere easier domain discarded delimiter
copied constructors construction combinations chunk chang await array alternatives accepting tempfile seekable
schedule repeated relevant progress produces presence prefixed normpath literals indented incoming implicit funcname
entirely detailed defining commonly collapse building bindings validation unbuffered transports tracebacks thing
surrounding sufficient success situations signatures serialized semaphores saved restriction requirement registering
punctuation parentheses meaningful license isdir invocation interaction initializer inheritable indirectly incremented
impossible implied implicitly gettimeout getline getaddrinfo generating garbage excepthook established essentially
epsilon effectively distribute distinguish delta decompress containers contact consisting consistency computation
compilation cleared black begin backslashes assumes assignments arithmetic arbitrarily applicable prompt native logger
listed github getpid fspath detach causes wrong whole token queue prior plain paths gives fixed email dummy catch
blank unused unhandled unclosed ukrainian textwrap taken symbolic switch surrogatepass stripping specifier slightly
setup session sensitive searching scrolled resolved released redundant readinto quote product preserve master
malformed makefile lowercase logging locale libraries letters larger knowledge keeping iterators invoked informational
illegal guarantee generates futures fsencode frozen finish family expecting entered editwin earlier direction consume
consequential concrete compress communication clean circumstances capture breaking blocksize appending across whose
popen delay chain unlink uncompressed translated threadsafe subsequently simplified settimeout remote particularly
origin notification namespaces milliseconds instantiated ignorecase finalization expect descriptions describing
dependency dagger convention caught annotation visible transparent translation synchronize smaller setblocking receive
ready pyshell overwritten network modname machine limitations large iscoroutine inheritance indentwidth ignores
getpeername formats forever emptystring dynamically controlling contextvars conditional communicate collect
checkbutton calculation browser template searched replaces redirect prevents prefixes metadata identify hashable
features document deepcopy datetime computed category binascii attached works wikipedia transform tests stuff
showerror scrollbar quotes precision points params nbytes microsoft marker marked indicated height finalizer figure
field faster extracted expensive errno ending dialog backslash asynchronously widgets sending pairs listdir label
install expects exclude applied lstrip latter words warranties unpickling terminator substitutions spawning skipping
setsockopt sendfile selector reported repeatedly releases produced posix ordering optimize obtained manually
management maintain language instantiating identified htest fsdecode finalize expandtabs converts constant compliance
bootstrapping async although algorithms accessible accessed writes unspecified unable triggered synchronization
scheduled rowconfigure routine representations remains recent random predicate partially operating longest localhost
instruction indices independent immutable identifying hexadecimal having handshake getting getattribute forward force
exiting effective distributed differential detect darwin console concatenated choices canonical cancellation
byelorussian become attempted apply anyway additionally acquire slots leave doing unpack things terminal routines
requests please overhead little inserted infinite embedded database cyrillic circular changing bytecode attempts
amount virtual subject someone prepare perhaps ordered minimum helpers enabled decoded basic themselves statistics
sslcontext interpretation foreground expanduser duplicates coroutines convenient charbuffertype submodule similarly
proper overwrite locations loader isfile invariant installed flush comparing candidate callbacks alternate addresses
unnecessary total tokenize terminating skipped silently remember priority packages occurrences nonlocal necessarily
limited leaving floating failure explanation escaped efficiently describe concatenation complicated completions child
brackets account simpledialog parsed manipulation direct dependencies cached maybe known fails width utility suffix
subclassed structures sharp setitem rpartition resolve readlines reached preceding precedence potential positional
pickle opened normalized mutable monotonic merchantability member inherit further feature efficient destroyed
dependent decorator contained compliant completely collected checks button bound appears abstractmethods whatever
truncate programs pickling hostname expanded detected consumed consists compared struct editor temporarily
subdirectories streams startup sockets shell responsible permissions padding neither lists identifiers differences
depends contextmanager consecutive certain bufsize accepts widget warranty unique unfortunately undocumented style
specifically retrieved retrieve quoted problems preferred performed overrides others optimized multiline modifications
micsft linecache iowrapper instantiation highlight getframe fullname formatter follow exclusive dispatch children
chars blocks assuming assertion writelines statements overriding occurrence generators eventually documented
concurrent calculated waiting usage under several produce problem decimal cause binding asyncio rights nested loaded
issues entire pound splitext security occurred ignoring utilities universal unconditionally trying truncated treated
title timestamp short resources replacing reduction potentially micro making locals literal limit lemburg
iscoroutinefunction insensitive increment expressions enable destination cpython compute borderwidth underscore
returncode referenced reasonable messagebox makes internally interfaces determines collection cases built assignment
unrecognized report inside groups bottom applications abstractmethod wrapping shouldn settings setstate response
purposes pathname parts normcase licensed introspection inspect commands cleanup boolean assumed assigned
appropriately allowing abspath reason providing framework filter container completed column client almost acute
unavailable systems stdin represented reasons printed possibility pending opening getsockname firstlineno execute
every connections compression comparisons combination charset annotations whenever stripped script macron integral
handlers effect drawings docstrings digits converting controls configured compressed appear times debug alias vulgar
transport simply remainder protocols omitted modify members machinery incompatible handled expand executing
dictionaries destroy defines connected component complex columnconfigure against printing keywords examples compiler
occurs memory likely bullet author adding weakref upper threads stack restore regardless recognized originally numeric
needs interesting follows disable desired derived constructed consistent connect stroke stored printable metaclass
equal enough cache writable modifier getstate appended takes request place outside happens frame environ again
intersection indent inconsistent fields distribution continuation might filesystem verbose though starts specialized
significant server semantics recommended quarter perform ordinal newlines getcodec generally external enter
descriptors deleted counter corresponds buffering better becomes argparse accepted yscrollcommand store later float
angle shared rather fileno custom actual active working started purpose manager general discard checked transfer
suppress selected quarters infinity consider spaces sometimes signal resolution reset properties normalize individual
incorrect incomplete importing https exist behaviour agreement updated those require looking local interrupted
instantiate headers extract creates attempt status config validate overflow integers included getvalue feminine extra
executed eoferror comments backslashreplace yield window reduce processed handles correctly calculate completion
comparison sentinel select registry properly option lookup disabled asynchronous setattr named maxsize flags entry
unchanged mechanism lineno inherited frozenset events displayed debugging caller unregister together supporting
suitable successful specifying separators passing namedtuple ligature imports foundation especially contextlib
components compiled rstrip really never least grave initialization authentication wrapped usually translate
respectively recursion processes point platforms pattern partition optimization means interactive identical
getfilesystemencoding duplicate docstring definitions define coroutine convenience construct cancelled assume geometry
basename addition seven issue eight tuples socket public optionally guaranteed conditions allows seconds related
factory curly terminate temporary syntax selection replaced imported explicit configure around valid tilde testing
still compare closing modification happen failed action below readable normally iterator indicate identity finished
fallback various typically sequences requested parsing multibyte masculine described comment bootstrap address accept
strip based target their private matches inverted interpreted exactly element dirname creation contributor alternative
terminated subsequent formatting would structure shift separated offset condition allow pilcrow meaning longer
checking blocking abstract specify signature represent replacement recursively maximum issubclass indicating
indentation important future filenames encoded avoid configuration comma about implementing release files could added
minus formatted stacklevel splitlines qualname keyboard background vendors leading however event display ascii within
thread ensure tkinter therefore supplied successfully statement shutdown results prevent operator importlib
highlightthickness creating colon state setdefault identifier digit unless degree writing similar initialized clear
calls build being abcdefghijklmnopqrstuvwxyz software intended extended elements buffered stdout parse common package
latin normal medium definition until separate positive followed ellipsis builtins absolute numbers lines ignored
helper encountered directories cedilla lower toplevel second reversed parser closed binary super small represents
program previously correct changes changed useful prefix lambda execution during wrapper relative location builtin
header broken permission overridden recursive reading provide converted algorithm reserved iterable backward order
middle timeout regular performance partial getitem entries count undefined types stderr resulting resource received
operations modified kwargs itertools extend determined considered newline missing raises access matching currency
three sorted remaining level itself initial indicates found content allowed accent difference setting options messages
globals callback table hyphen doesn device bytearray match extensions details conversion generate dollar where above
surrogateescape search items interrupt depending probably includes contents memoryview executable associated include
handler generic write specifies indicator equals beginning versions ignore unexpected tuple processing index
descriptor split specification readline parent library enquiry deprecation according square simple record exists
compatible print letter keyword position functionality bytes present integer idlelib generator expression everything
empty backwards since possibly length global buffer threading namespace given close change references explicitly
requires names insert space codec nothing modules implement application handling fraction endswith group final range
heading block functools determine behavior arbitrary runtime description subprocess particular parameters implements
multibytecodec anything actually something these starting solidus interpreter environment convert iteration removed
system raised existing callable subclasses immediately capital variable unittest trailing output cancel contain
charmap variables deprecated constants division running special provides complete unknown supports previous mappings
right passed operation bracket there protocol multiprocessing source always calling either diaeresis check after
warnings using pointing expected carriage double underlying other extension directory classes gencodec warning
superscript percent whitespace initialize equivalent register enumerate needed through escape update returning handle
created command compile another required override internal connection staticmethod cannot first provided example
unsupported input asterisk remove unicode section defined subclass verbosity necessary assert platform documentation
values currently context defaults question original while process parameter instances specific property multiplication
additional representing delete windows greater between vertical backspace appropriate codecs whether traceback
supported strings invalid multiple strict reference oserror including directly written message writer which tabulation
result objects start automatically ampersand single sequence getattr before collections semicolon interface
implementations dictionary reader standard quotation format raise version decoding value exceptions filename create
hasattr constructor classmethod without reverse break method synchronous corresponding instead called representation
possible replace methods finally acknowledge substitute containing commercial apostrophe contains registered encoder
control circumflex optional errors attributes negative decoder different stream support because mapping string
horizontal should error encode transmission already decode returned separator following append characters exclamation
object information returns continue parenthesis current arguments instance generated available number false startswith
copyright argument encodings compatibility otherwise specified implemented functions default class except exception
attribute module encoding character python getregentry function implementation incremental streamwriter streamreader
isinstance return import incrementalencoder incrementaldecoder
"""
